-- uses: city_lines
SELECT city_code, item_id, count(*) AS lines, count(DISTINCT member_card) AS cards,
       max(price) AS max_price, median(price) AS median_price,
       round(1 - median_price / nullif(max_price, 0), 9) AS median_amplitude
FROM city_lines
WHERE price IS NOT NULL
GROUP BY city_code, item_id
HAVING max_price > 0 AND median_amplitude > 0.75
