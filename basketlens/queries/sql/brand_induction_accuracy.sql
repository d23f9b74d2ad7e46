-- uses: item_detail
WITH judged AS (
    SELECT DISTINCT item_id, family_code,
           CASE
               WHEN induced_brand = item_brand THEN 'exact'
               WHEN induced_brand = '' THEN 'wrong'
               WHEN starts_with(item_brand, induced_brand) OR starts_with(induced_brand, item_brand)
                   THEN 'prefix'
               ELSE 'wrong'
           END AS verdict
    FROM item_detail
    WHERE item_brand <> ''
)
SELECT family_code, count(*) AS items,
       count(*) FILTER (verdict = 'exact') AS exact_items,
       count(*) FILTER (verdict = 'prefix') AS prefix_items,
       count(*) FILTER (verdict = 'wrong') AS wrong_items,
       exact_items / items AS accuracy
FROM judged
GROUP BY family_code
