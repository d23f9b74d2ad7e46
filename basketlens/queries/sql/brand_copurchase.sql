-- uses: window_lines, item_brands
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY brand_family) AS reach
    FROM (
        SELECT DISTINCT ticket_id, brand_family FROM window_lines JOIN item_brands USING (item_id)
    )
)
SELECT a.brand_family AS brand_a, b.brand_family AS brand_b, count(*) AS tickets,
       count(*) * (SELECT count(DISTINCT ticket_id) FROM held) / (a.reach * b.reach) AS lift
FROM held AS a JOIN held AS b ON a.ticket_id = b.ticket_id AND a.brand_family < b.brand_family
GROUP BY brand_a, brand_b, a.reach, b.reach
HAVING count(*) >= 5
