-- uses: city_lines
SELECT member_card, city_code, store_code, CAST(count(DISTINCT ticket_id) AS INTEGER) AS ticket_num
FROM city_lines
GROUP BY member_card, city_code, store_code
