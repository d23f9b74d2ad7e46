-- The reporting feed's lines, once per label row of their shopper. A buyer counts once per period.
-- uses: customer_labels
SELECT brandname, territoryname, categoryname, stoformat AS store_format, ticket_date, load_date,
       coalesce(label, 'others') AS label,
       (card_account, feed.store_code, city_code) AS buyer,
       brandname || territoryname || stoformat IS NOT NULL AS has_share
FROM dashboard_fact AS feed
LEFT JOIN customer_labels AS own ON member_card = card_account AND own.store_code = feed.store_code
LEFT JOIN store_master ON stostocd = feed.store_code
WHERE categoryname IS NOT NULL
