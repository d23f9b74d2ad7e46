-- uses: clean_sales, family_master
WITH named AS (
    SELECT DISTINCT item_id, item_brand, itmldesc, family_code, family_chn_name
    FROM clean_sales LEFT JOIN family_master USING (family_code)
    WHERE itmldesc IS NOT NULL AND family_code IS NOT NULL
), induced AS (
    SELECT *,
           left(itmldesc, IF(count(DISTINCT left(itmldesc, 3)) OVER alike = 1, 3, 2))
               AS induced_brand
    FROM named
    WINDOW alike AS (PARTITION BY family_code, left(itmldesc, 2))
)
SELECT *,
       item_brand || '_' || family_chn_name AS listed_brand_family,
       IF(item_brand <> '', item_brand, induced_brand) || '_' || family_chn_name AS brand_family
FROM induced
