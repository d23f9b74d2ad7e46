-- uses: label_claims
WITH cutoffs AS (
    SELECT CAST(unnest([0.15, 0.30, 0.45, 0.60, 0.75]) AS DECIMAL(3, 2))
), labelled AS (
    SELECT bargain_cutoff, finest_cutoff,
           CASE
               WHEN bool_or(smart_shopper AND allowed.smart) THEN 'smart'
               WHEN bool_or(value_f > finest_cutoff AND allowed.finest) THEN 'finest'
               WHEN bool_or(value_d > bargain_cutoff AND allowed.bargain) THEN 'bargain'
               WHEN bool_or(quick AND allowed.quick) THEN 'quick'
               WHEN bool_or(pleasure) THEN 'pleasure'
               ELSE 'others'
           END AS label
    FROM label_claims, cutoffs AS b (bargain_cutoff), cutoffs AS f (finest_cutoff)
    GROUP BY bargain_cutoff, finest_cutoff, member_card, store_code
)
SELECT bargain_cutoff, finest_cutoff, label, count(*) AS shoppers,
       count(*) / sum(count(*)) OVER (PARTITION BY bargain_cutoff, finest_cutoff) AS share
FROM labelled
GROUP BY bargain_cutoff, finest_cutoff, label
