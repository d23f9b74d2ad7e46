-- uses: customer_labels
SELECT DISTINCT member_card, store_code, coalesce(label, 'others') AS label FROM customer_labels
