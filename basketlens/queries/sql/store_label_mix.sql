-- uses: shopper_labels
SELECT store_code, label, stoformat AS store_format, count(*) AS shoppers,
       shoppers / sum(shoppers) OVER (PARTITION BY store_code) AS share,
       share / (sum(shoppers) OVER (PARTITION BY label) / sum(shoppers) OVER ()) AS chain_index
FROM shopper_labels LEFT JOIN store_master ON stostocd = store_code
GROUP BY store_code, label, stoformat
