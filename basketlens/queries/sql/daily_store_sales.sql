-- Sales per store and day, from each ticket's first delivery.
-- uses: valid_lines
WITH first_deliveries AS (
    SELECT store_code, ticket_id, min(load_time) AS load_time FROM till_lines GROUP BY ALL
)
SELECT territory_code, store_code, trxn_date, count(*) AS lines,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM valid_lines JOIN first_deliveries USING (store_code, ticket_id, load_time)
GROUP BY territory_code, store_code, trxn_date
