-- uses: window_lines, item_brands
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT member_card, store_code, brand_family, CAST(rating AS DOUBLE) AS rating
    FROM window_lines JOIN item_brands USING (item_id) LEFT JOIN brand_ratings USING (brand_family)
), spread (iteration, brand_family, amplitude) AS (
    SELECT DISTINCT 0, brand_family, coalesce(rating, 0) FROM links
    UNION ALL
    SELECT iteration + 1, brand_family, coalesce(rating, avg(taste))
    FROM (
        SELECT *, avg(amplitude) OVER (PARTITION BY member_card, store_code) AS taste
        FROM spread JOIN links USING (brand_family)
        WHERE iteration < 10
    )
    GROUP BY iteration, brand_family, rating
)
SELECT brand_family, count(*) AS shoppers, rating IS NOT NULL AS rated,
       round(any_value(amplitude), 9) AS amplitude
FROM links JOIN spread USING (brand_family)
WHERE iteration = 10
GROUP BY brand_family, rating
