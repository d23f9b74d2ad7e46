-- uses: window_lines, shopper_labels
SELECT * REPLACE (coalesce(label, 'others') AS label)
FROM window_lines LEFT JOIN shopper_labels USING (member_card, store_code)
