-- uses: city_lines, discount_value, finest_value, pleasure_value
SELECT member_card, city_code, store_code, value_f, value_d, value_p,
       CAST(count(DISTINCT ticket_id) AS INTEGER) AS ticket_num
FROM city_lines
JOIN finest_value USING (member_card, store_code)
JOIN discount_value USING (member_card, store_code)
JOIN pleasure_value USING (member_card, store_code)
GROUP BY ALL
