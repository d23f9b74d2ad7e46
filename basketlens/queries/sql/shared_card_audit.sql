-- uses: window_lines
WITH lines AS (
    SELECT *, count(DISTINCT ticket_id) OVER (PARTITION BY member_card, trxn_date) AS day_tickets
    FROM window_lines
)
SELECT member_card, count(DISTINCT store_code) AS stores, count(DISTINCT ticket_id) AS tickets,
       max(day_tickets) AS peak_day_tickets, count(*) AS lines,
       count(*) / (SELECT count(*) FROM window_lines) AS line_share
FROM lines
GROUP BY member_card
HAVING stores >= 5 OR peak_day_tickets >= 10
