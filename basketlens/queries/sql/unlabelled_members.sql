-- uses: window_lines, customer_labels
WITH graded AS (
    SELECT member_card, store_code, max(label) AS label,
           bool_or(smart_shopper OR bargain OR finest OR pleasure OR quick) AS flagged
    FROM customer_labels
    GROUP BY member_card, store_code
)
SELECT member_card, store_code,
       CASE
           WHEN count(city_code) = 0 THEN 'no_city'
           WHEN NOT regexp_matches(member_card, '[0-9]\z') THEN 'card_tail'
           WHEN store_code LIKE '9%' OR store_code = '353' THEN 'excluded_store'
           WHEN NOT bool_or(flagged) THEN 'no_flag'
           ELSE 'outscored'
       END AS reason,
       count(DISTINCT ticket_id) AS tickets,
       CAST(sum(sales_amt) AS DECIMAL(22, 2)) AS sales_amt
FROM window_lines LEFT JOIN graded USING (member_card, store_code)
WHERE label IS NULL
GROUP BY member_card, store_code
