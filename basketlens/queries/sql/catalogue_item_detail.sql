-- uses: family_master
WITH listed AS (
    SELECT itmitmid AS item_id, itmlbrand, itmldesc, left(itmdpcd || itmitmcd, 4) AS family_code
    FROM item_master
    WHERE itmdpcd IS NOT NULL AND itmitmcd IS NOT NULL AND itmldesc IS NOT NULL
), induced AS (
    SELECT *,
           left(itmldesc, IF(count(DISTINCT left(itmldesc, 3)) OVER alike = 1, 3, 2))
               AS induced_brand
    FROM listed
    WINDOW alike AS (PARTITION BY family_code, left(itmldesc, 2))
)
SELECT DISTINCT item_id, family_code, family_chn_name, induced_brand,
       IF(itmlbrand <> '', itmlbrand, induced_brand) || '_' || family_chn_name AS brand_family
FROM induced LEFT JOIN family_master USING (family_code)
