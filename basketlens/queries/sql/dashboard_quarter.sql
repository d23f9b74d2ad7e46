-- uses: labelled_feed
SELECT brandname, territoryname, categoryname, store_format, 'L3M' AS period_type, label,
       count(DISTINCT buyer) AS number,
       IF(has_share, number / sum(number) OVER peers, NULL) AS perct
FROM labelled_feed
WHERE ticket_date BETWEEN DATE '2018-10-01' AND DATE '2018-12-31'
GROUP BY brandname, territoryname, categoryname, store_format, label, has_share
WINDOW peers AS (PARTITION BY brandname, territoryname, categoryname, store_format)
