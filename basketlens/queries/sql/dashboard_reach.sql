-- The exact counts that the daily sketches estimate.
SELECT period_type, categoryname, brandname,
       count(*) AS lines, count(DISTINCT card_account) AS cards
FROM dashboard_fact JOIN report_periods ON ticket_date >= date_start AND ticket_date < date_end
WHERE card_account IS NOT NULL AND categoryname IS NOT NULL
GROUP BY period_type, categoryname, brandname
