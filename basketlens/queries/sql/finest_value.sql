-- uses: city_lines, item_brands, brand_family_weight
WITH entries AS (
    SELECT DISTINCT member_card, store_code, ticket_id, item_id, weight,
           coalesce(rating, 0) AS amplitude
    FROM city_lines
    LEFT JOIN item_brands USING (item_id)
    LEFT JOIN brand_family_weight USING (brand_family)
    LEFT JOIN brand_ratings USING (brand_family)
)
SELECT member_card, store_code, round(sum(amplitude * weight) / sum(weight), 9) AS value_f
FROM entries
GROUP BY member_card, store_code
