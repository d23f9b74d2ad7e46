-- The purchases behind discount values, each with its amplitude and weight.
-- uses: city_lines, item_city_stats
SELECT DISTINCT member_card, store_code, city_code, ticket_id, item_id, dept_code, sales_qty,
       1 - price / nullif(max_price, 0) AS amplitude,
       disc_weight * (sales_qty / unit_quantity) ** 2 AS weight
FROM city_lines JOIN item_city_stats USING (city_code, item_id)
