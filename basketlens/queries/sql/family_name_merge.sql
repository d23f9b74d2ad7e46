-- uses: window_lines, family_master, dept_snapshot
WITH sold AS (
    SELECT DISTINCT family_code, family_chn_name, dept_nm_lcl,
           regexp_replace(family_chn_name, '[(（|].*[)）|]', '', 'g') AS cleaned_name
    FROM window_lines
    JOIN family_master USING (family_code)
    JOIN dept_snapshot ON dept_cd = dept_code
), imported AS (
    SELECT dept_nm_lcl, string_split(cleaned_name, '进口')[2] AS ending
    FROM sold
    WHERE ending NOT IN ('水', '食品', '茶')
)
SELECT *,
       coalesce(
           IF(right(cleaned_name, 2) IN ('猪肉', '鸡肉', '羊肉', '牛肉'), right(cleaned_name, 2), NULL),
           dept_nm_lcl || '|' || (
               SELECT arg_max(ending, length(ending))
               FROM imported
               WHERE imported.dept_nm_lcl = sold.dept_nm_lcl AND ends_with(cleaned_name, ending)
           ),
           family_chn_name
       ) AS new_family_name
FROM sold
