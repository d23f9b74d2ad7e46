-- uses: city_lines, item_brands
SELECT brand_family, count(DISTINCT ticket_id) AS ticket_num, 1 / log10(ticket_num + 1) AS weight
FROM city_lines JOIN item_brands USING (item_id)
GROUP BY brand_family
