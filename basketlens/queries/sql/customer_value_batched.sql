-- uses: city_lines, item_city_stats, item_brands, family_scores
WITH lines AS (
    SELECT *, CAST((dense_rank() OVER (ORDER BY city_code) - 1) // 10 AS INTEGER) AS batch_id
    FROM city_lines JOIN item_city_stats USING (city_code, item_id)
), branded AS (
    SELECT *,
           1 / log10(count(DISTINCT ticket_id) OVER (PARTITION BY batch_id, brand_family) + 1)
               AS weight
    FROM lines JOIN item_brands USING (item_id) LEFT JOIN brand_ratings USING (brand_family)
), finest AS (
    SELECT batch_id, member_card, store_code, round(weighted_avg(amplitude, weight), 9) AS value_f
    FROM (
        SELECT DISTINCT batch_id, member_card, store_code, ticket_id, item_id, weight,
               coalesce(rating, 0) AS amplitude
        FROM branded
    )
    GROUP BY ALL
), discount AS (
    SELECT batch_id, member_card, store_code,
           round(sum(amplitude * weight) / sum(weight), 9) AS value_d
    FROM (
        SELECT DISTINCT batch_id, member_card, store_code, city_code, ticket_id, item_id, dept_code,
               sales_qty, 1 - price / nullif(max_price, 0) AS amplitude,
               disc_weight * (sales_qty / unit_quantity) ** 2 AS weight
        FROM lines
    )
    GROUP BY ALL
), pleasure AS (
    SELECT batch_id, member_card, store_code,
           round(weighted_avg(n_score, sales_qty / unit_quantity), 9) AS value_p
    FROM (
        SELECT DISTINCT batch_id, member_card, store_code, ticket_id, item_id, dept_code,
               family_code, sales_qty, n_score
        FROM lines JOIN family_scores USING (family_code)
    )
    JOIN (SELECT DISTINCT batch_id, item_id, city_code, unit_quantity FROM lines)
        USING (batch_id, item_id)
    GROUP BY ALL
)
SELECT member_card, city_code, store_code, value_f, value_d, value_p,
       CAST(count(DISTINCT ticket_id) AS INTEGER) AS ticket_num, batch_id
FROM lines
LEFT JOIN finest USING (batch_id, member_card, store_code)
LEFT JOIN discount USING (batch_id, member_card, store_code)
LEFT JOIN pleasure USING (batch_id, member_card, store_code)
GROUP BY ALL
