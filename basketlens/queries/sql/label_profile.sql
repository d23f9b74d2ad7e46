-- uses: labelled_lines
WITH sums AS (
    SELECT label, count(DISTINCT (member_card, store_code)) AS shoppers,
           count(DISTINCT (member_card, store_code, ticket_id)) AS tickets,
           CAST(sum(coalesce(sales_amt, 0)) AS DECIMAL(22, 2)) AS sales_amt,
           CAST(sum(list_sum([0, coupon_disc, promo_disc, mpsp_disc])) AS DECIMAL(22, 2))
               AS discount_amt
    FROM labelled_lines
    GROUP BY label
)
SELECT *, sales_amt / tickets AS amt_per_ticket,
       discount_amt / nullif(sales_amt + discount_amt, 0) AS discount_share
FROM sums
