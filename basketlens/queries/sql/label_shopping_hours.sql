-- uses: labelled_lines
SELECT label, day_of_week, CAST(hour(trxn_time) AS INTEGER) AS hour_of_day,
       count(DISTINCT ticket_id) AS tickets, CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt,
       tickets / sum(tickets) OVER (PARTITION BY label) AS ticket_share
FROM labelled_lines
WHERE trxn_time IS NOT NULL
GROUP BY label, day_of_week, hour_of_day
