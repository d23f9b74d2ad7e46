SELECT store_code,
       CASE
           WHEN trxn_date < DATE '$window_start' OR trxn_date >= DATE '$window_end'
               THEN 'outside_window'
           WHEN member_account IS NULL THEN 'no_account'
           WHEN member_card IS NULL THEN 'no_card'
           WHEN dept_code IS NULL OR dept_code = '22' THEN 'department'
           WHEN bp_flag IS NOT NULL THEN 'bulk'
           WHEN sales_qty IS NULL OR sales_qty <= 0 THEN 'quantity'
           WHEN pos_group IS NULL OR pos_group = 9 THEN 'pos_group'
           ELSE 'kept'
       END AS outcome,
       count(*) AS lines,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM till_lines
GROUP BY store_code, outcome
