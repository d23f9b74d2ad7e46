-- uses: shopper_labels
WITH visits AS (
    SELECT period_type, territoryname, categoryname, coalesce(label, 'others') AS label,
           (card_account, feed.store_code) AS shopper
    FROM dashboard_fact AS feed
    JOIN report_periods ON ticket_date >= date_start AND ticket_date < date_end
    LEFT JOIN shopper_labels AS own
        ON member_card = card_account AND own.store_code = feed.store_code
    WHERE card_account IS NOT NULL AND feed.store_code IS NOT NULL AND categoryname IS NOT NULL
), counted AS (
    SELECT period_type,
           CASE grouping(territoryname, categoryname)
               WHEN 0 THEN 'category' WHEN 1 THEN 'territory' ELSE 'all'
           END AS level,
           territoryname, categoryname, label, count(DISTINCT shopper) AS shoppers
    FROM visits
    GROUP BY period_type, label, ROLLUP (territoryname, categoryname)
)
SELECT *,
       shoppers / sum(shoppers) OVER (PARTITION BY period_type, level, territoryname, categoryname)
           AS share
FROM counted
