WITH earlier AS (
    FROM {shopper_labels 2018-01-01 2018-07-01}
), later AS (
    FROM {shopper_labels 2018-07-01 2019-01-01}
)
SELECT coalesce(earlier.label, 'absent') AS from_label, coalesce(later.label, 'absent') AS to_label,
       count(*) AS shoppers, shoppers / sum(shoppers) OVER (PARTITION BY from_label) AS share
FROM earlier FULL JOIN later USING (member_card, store_code)
GROUP BY from_label, to_label
