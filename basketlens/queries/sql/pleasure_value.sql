-- uses: city_lines, item_city_stats, family_scores
WITH entries AS (
    SELECT DISTINCT member_card, store_code, ticket_id, item_id, dept_code, family_code, sales_qty,
           n_score
    FROM city_lines LEFT JOIN family_scores USING (family_code)
)
SELECT member_card, store_code,
       round(weighted_avg(n_score, sales_qty / unit_quantity), 9) AS value_p
FROM entries JOIN item_city_stats USING (item_id)
GROUP BY member_card, store_code
