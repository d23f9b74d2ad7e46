-- Sales per week, store and label after the labelled window.
-- uses: valid_lines, shopper_labels
SELECT CAST(date_trunc('week', trxn_date) AS DATE) AS week_start, store_code,
       coalesce(label, 'others') AS label, count(*) AS lines,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM valid_lines LEFT JOIN shopper_labels USING (member_card, store_code)
WHERE trxn_date >= DATE '$window_end'
GROUP BY ALL
