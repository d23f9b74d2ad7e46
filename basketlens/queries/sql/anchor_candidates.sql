-- Prices are compared by cross-multiplying, which is exact.
-- uses: window_lines, item_detail
WITH offers AS (
    SELECT family_code, brand_family,
           CAST(sum(sales_amt) * 1000 AS HUGEINT) AS amount,
           CAST(sum(sales_qty) * 1000 AS HUGEINT) AS quantity
    FROM window_lines JOIN item_detail USING (item_id, family_code)
    WHERE sales_amt IS NOT NULL AND brand_family IS NOT NULL
    GROUP BY family_code, brand_family
    HAVING count(*) >= 15
), ranked AS (
    SELECT family_code, own.brand_family, own.amount / own.quantity AS price,
           count(*) FILTER (other.amount * own.quantity < own.amount * other.quantity) AS cheaper
    FROM offers AS own JOIN offers AS other USING (family_code)
    GROUP BY family_code, own.brand_family, price
)
SELECT family_code, count(*) AS candidates,
       first(brand_family ORDER BY cheaper, brand_family) AS low_word,
       first(price ORDER BY cheaper, brand_family) AS low_price,
       first(brand_family ORDER BY cheaper DESC, brand_family) AS high_word,
       first(price ORDER BY cheaper DESC, brand_family) AS high_price
FROM ranked
GROUP BY family_code
HAVING max(cheaper) > 0
