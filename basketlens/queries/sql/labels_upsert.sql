-- uses: customer_labels
WITH older AS (
    SELECT DISTINCT member_card, store_code, label FROM customer_labels
), newer AS (
    SELECT DISTINCT member_card, store_code, label FROM {customer_labels 2019-01-01 2019-04-01}
)
SELECT member_card, store_code,
       IF(newer.store_code IS NULL, older.label, newer.label) AS label,
       older.label AS previous_label,
       CASE
           WHEN older.store_code IS NULL THEN 'inserted'
           WHEN newer.store_code IS NULL THEN 'kept'
           WHEN older.label IS DISTINCT FROM newer.label THEN 'updated'
           ELSE 'unchanged'
       END AS action
FROM older FULL JOIN newer USING (member_card, store_code)
