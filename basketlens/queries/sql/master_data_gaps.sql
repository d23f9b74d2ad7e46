-- uses: family_master
WITH affected (problem, code, trxn_date) AS (
    SELECT 'unknown_item', CAST(item_id AS VARCHAR), trxn_date
    FROM till_lines ANTI JOIN item_master ON itmitmid = item_id
    UNION ALL
    SELECT 'unknown_family', family_code, trxn_date
    FROM till_lines ANTI JOIN family_master USING (family_code)
    UNION ALL
    SELECT 'unknown_dept', dept_code, trxn_date
    FROM till_lines ANTI JOIN dept_history ON dept_cd = dept_code
    UNION ALL
    SELECT 'unknown_store', store_code, trxn_date
    FROM till_lines ANTI JOIN store_master ON stostocd = store_code
    UNION ALL
    SELECT 'item_in_several_families', CAST(item_id AS VARCHAR), trxn_date
    FROM till_lines QUALIFY count(DISTINCT family_code) OVER (PARTITION BY item_id) > 1
    UNION ALL
    SELECT 'store_in_several_cities', store_code, trxn_date
    FROM till_lines QUALIFY count(DISTINCT city_code) OVER (PARTITION BY store_code) > 1
)
SELECT problem, code, count(*) AS lines, min(trxn_date) AS first_date, max(trxn_date) AS last_date
FROM affected
WHERE code IS NOT NULL
GROUP BY problem, code
