SELECT dept_id, dept_cd, dept_nm_lcl, dept_nm_en, div_id
FROM dept_history
QUALIFY row_number() OVER (
    PARTITION BY dept_cd
    ORDER BY date_key DESC NULLS LAST, dept_id DESC NULLS LAST, dept_nm_lcl DESC NULLS LAST,
             dept_nm_en DESC NULLS LAST, div_id DESC NULLS LAST
) = 1
