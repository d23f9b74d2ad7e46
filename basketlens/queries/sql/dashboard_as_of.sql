-- uses: labelled_feed
WITH today AS (
    SELECT DATE '2019-03-26' AS as_of, date_trunc('week', as_of) AS monday,
           date_trunc('month', as_of) AS month_start, date_trunc('year', as_of) AS year_start
), periods AS (
    SELECT period_type, CAST(first_day AS DATE) AS date_start, CAST(day_after AS DATE) AS date_end
    FROM today, LATERAL (VALUES
        ('WTD', monday, as_of),
        ('MTD', month_start, as_of),
        ('YTD', year_start, as_of),
        ('L1W', monday - INTERVAL 1 WEEK, monday),
        ('L4W', monday - INTERVAL 4 WEEK, monday),
        ('L1M', month_start - INTERVAL 1 MONTH, month_start),
        ('L3M', month_start - INTERVAL 3 MONTH, month_start),
        ('L6M', month_start - INTERVAL 6 MONTH, month_start),
        ('L1Y', year_start - INTERVAL 1 YEAR, year_start)
    ) AS bounds (period_type, first_day, day_after)
)
SELECT brandname, territoryname, categoryname, store_format, period_type, label,
       count(DISTINCT buyer) AS number,
       IF(has_share, number / sum(number) OVER peers, NULL) AS perct,
       date_start, date_end
FROM labelled_feed JOIN periods ON ticket_date >= date_start AND ticket_date < date_end
GROUP BY brandname, territoryname, categoryname, store_format, period_type, label, has_share,
         date_start, date_end
WINDOW peers AS (PARTITION BY brandname, territoryname, categoryname, store_format, period_type)
