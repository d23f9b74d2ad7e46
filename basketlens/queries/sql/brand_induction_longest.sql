-- uses: clean_sales
WITH starts AS (
    SELECT family_code, left(itmldesc, 2) AS head, width, count(DISTINCT item_id) AS items,
           min(left(itmldesc, width)) AS shared
    FROM clean_sales, generate_series(2, 11) AS widths (width)
    WHERE family_code IS NOT NULL AND itmldesc IS NOT NULL
    GROUP BY family_code, head, width
    HAVING count(DISTINCT left(itmldesc, width)) = 1
)
SELECT family_code, head, items, arg_max(shared, width) AS induced_brand
FROM starts
GROUP BY family_code, head, items
