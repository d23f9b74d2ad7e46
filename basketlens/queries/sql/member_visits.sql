-- uses: valid_lines
SELECT member_card, city_code, store_code, CAST(count(DISTINCT ticket_id) AS INTEGER) AS ticket_num,
       min(trxn_date) AS first_date, max(trxn_date) AS last_date
FROM valid_lines
WHERE city_code IS NOT NULL
GROUP BY member_card, city_code, store_code
