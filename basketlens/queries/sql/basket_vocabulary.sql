-- uses: basket_words
WITH bought AS (
    SELECT axis, word, count(*) AS occurrences,
           count(DISTINCT (store_code, member_card)) AS shoppers
    FROM basket_words
    GROUP BY axis, word
), anchors AS (
    SELECT DISTINCT axis, unnest([low_word, high_word]) AS word, true AS is_anchor
    FROM anchor_pairs
    WHERE axis IN ('finest', 'pleasure')
)
SELECT axis, word, coalesce(occurrences, 0) AS occurrences, coalesce(shoppers, 0) AS shoppers,
       coalesce(occurrences, 0) >= IF(axis = 'finest', 15, 5) AS kept,
       coalesce(is_anchor, false) AS is_anchor
FROM bought FULL JOIN anchors USING (axis, word)
