-- uses: window_lines
SELECT territory_code, store_code, count(*) AS lines,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM window_lines
GROUP BY territory_code, store_code
