-- uses: window_lines
SELECT trxn_date,
       count(*) FILTER (load_time < TIMESTAMP '2018-10-01') AS lines_before,
       count(*) AS lines_after,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM window_lines
GROUP BY trxn_date
