-- uses: window_lines, item_brands, shopper_labels
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY label) AS label_shoppers, count(*) OVER () AS all_shoppers
    FROM shopper_labels
), counted AS (
    SELECT label, brand_family, count(DISTINCT (member_card, store_code)) AS buyers,
           buyers * all_shoppers / (label_shoppers * sum(buyers) OVER (PARTITION BY brand_family))
               AS lift
    FROM sized JOIN window_lines USING (member_card, store_code) JOIN item_brands USING (item_id)
    GROUP BY label, brand_family, label_shoppers, all_shoppers
)
SELECT label,
       CAST(row_number() OVER (PARTITION BY label ORDER BY lift DESC, buyers DESC, brand_family)
            AS INTEGER) AS position,
       brand_family, buyers, lift
FROM counted
WHERE buyers >= 5
QUALIFY position <= 20
