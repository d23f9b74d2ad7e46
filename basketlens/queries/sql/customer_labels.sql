-- uses: label_claims
SELECT * EXCLUDE (value_d, value_f, value_p, allowed),
       CASE
           WHEN bool_or(smart_shopper AND allowed.smart) OVER shopper THEN 'smart'
           WHEN bool_or(finest AND allowed.finest) OVER shopper THEN 'finest'
           WHEN bool_or(bargain AND allowed.bargain) OVER shopper THEN 'bargain'
           WHEN bool_or(quick AND allowed.quick) OVER shopper THEN 'quick'
           WHEN bool_or(pleasure) OVER shopper THEN 'pleasure'
       END AS label
FROM label_claims
WINDOW shopper AS (PARTITION BY member_card, store_code)
