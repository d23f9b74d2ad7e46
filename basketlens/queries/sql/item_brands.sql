-- uses: item_detail
SELECT DISTINCT item_id, brand_family FROM item_detail WHERE brand_family IS NOT NULL
