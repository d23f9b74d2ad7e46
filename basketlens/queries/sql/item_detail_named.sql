-- uses: item_detail, family_name_merge
SELECT item_detail.*, new_family_name
FROM item_detail LEFT JOIN family_name_merge USING (family_code)
