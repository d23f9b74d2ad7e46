-- uses: store_sales
WITH contenders AS (
    SELECT *, median(CAST(sales_amt AS DECIMAL(24, 3))) OVER (PARTITION BY territory_code) AS middle
    FROM store_sales
    WHERE territory_code IN ('T1', 'T2', 'T3', 'T4', 'T5', 'T6', 'T7') AND sales_amt IS NOT NULL
), picks AS (
    SELECT first(store_code ORDER BY sales_amt DESC, store_code) AS store_code, 'top' AS ground
    FROM contenders GROUP BY territory_code
    UNION ALL
    SELECT first(store_code ORDER BY sales_amt, store_code), 'median'
    FROM contenders WHERE sales_amt >= middle GROUP BY territory_code
    UNION ALL
    SELECT '114', 'fixed'
)
SELECT store_code, bool_or(ground = 'top') AS is_top, bool_or(ground = 'median') AS is_median,
       bool_or(ground = 'fixed') AS is_fixed
FROM picks
GROUP BY store_code
