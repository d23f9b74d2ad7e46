-- uses: customer_labels
SELECT *, member_rows / sum(member_rows) OVER () AS share
FROM (
    SELECT smart_shopper, bargain, finest, pleasure, quick, coalesce(label, 'others') AS label,
           count(*) AS member_rows
    FROM customer_labels
    GROUP BY ALL
)
