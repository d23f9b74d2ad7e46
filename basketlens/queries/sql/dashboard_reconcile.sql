WITH till AS (
    SELECT DISTINCT member_card AS card, store_code, trxn_date AS day, true AS at_till
    FROM till_lines
), feed AS (
    SELECT DISTINCT card_account AS card, store_code, ticket_date AS day, true AS reported
    FROM dashboard_fact
)
SELECT store_code, CAST(date_trunc('month', day) AS DATE) AS month_start,
       count(*) FILTER (at_till AND reported) AS in_both,
       count(*) FILTER (reported IS NULL) AS till_only,
       count(*) FILTER (at_till IS NULL) AS dashboard_only
FROM till FULL JOIN feed USING (card, store_code, day)
WHERE card IS NOT NULL AND store_code IS NOT NULL AND day IS NOT NULL
GROUP BY store_code, month_start
