-- uses: window_lines, item_detail, family_master
WITH rated_items AS (
    SELECT item_id FROM item_detail JOIN brand_ratings USING (brand_family) WHERE rating IS NOT NULL
), rated_families AS (
    SELECT family_code FROM family_master JOIN family_ratings USING (family_chn_name)
    WHERE rating IS NOT NULL
), counted AS (
    SELECT dept_code, count(*) AS lines,
           count(*) FILTER (item_id IN (FROM rated_items)) AS brand_lines,
           count(*) FILTER (family_code IN (FROM rated_families)) AS family_lines
    FROM window_lines
    GROUP BY dept_code
)
SELECT *, brand_lines / lines AS brand_share, family_lines / lines AS family_share FROM counted
