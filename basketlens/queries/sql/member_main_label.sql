-- uses: customer_labels
WITH weighed AS (
    SELECT *, sum(ticket_num) OVER (PARTITION BY member_card, label) AS label_tickets,
           list_position(['smart', 'finest', 'bargain', 'quick', 'pleasure'], label) AS precedence
    FROM customer_labels
)
SELECT member_card,
       CAST(count(DISTINCT store_code) AS INTEGER) AS stores,
       CAST(count(DISTINCT label) AS INTEGER) AS label_count,
       first(label ORDER BY label_tickets DESC, precedence) FILTER (label IS NOT NULL)
           AS main_label,
       max(label_tickets) FILTER (label IS NOT NULL) / sum(ticket_num) AS ticket_share
FROM weighed
GROUP BY member_card
