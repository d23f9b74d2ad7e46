-- uses: window_lines, item_detail, training_stores
SELECT store_code, member_card, trxn_time, ticket_id, item_id, brand_family, family_chn_name
FROM window_lines LEFT JOIN item_detail USING (item_id)
WHERE store_code IN (SELECT store_code FROM training_stores)
  AND regexp_matches(member_card, '[0-9]\z')
