-- uses: window_lines
WITH judged AS (
    SELECT store_code, ticket_id, sales_amt, load_time > first_load AS again
    FROM window_lines
    JOIN (SELECT store_code, ticket_id, min(load_time) AS first_load FROM till_lines GROUP BY ALL)
        USING (store_code, ticket_id)
)
SELECT store_code, count(*) AS lines,
       count(DISTINCT ticket_id) FILTER (again) AS resent_tickets,
       count(*) FILTER (again) AS resent_lines,
       CAST(sum(sales_amt) FILTER (again) AS DECIMAL(22, 2)) AS resent_amt,
       resent_lines / lines AS resent_share
FROM judged
GROUP BY store_code
