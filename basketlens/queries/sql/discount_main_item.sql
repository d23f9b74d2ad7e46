-- uses: discount_entries
SELECT member_card, store_code, item_id,
       sum(weight) / sum(sum(weight)) OVER shopper AS weight_share,
       round(sum(amplitude * weight) / sum(weight), 9) AS item_discount,
       coalesce(sum(amplitude * weight), 0) / sum(sum(weight)) OVER shopper AS contribution
FROM discount_entries
GROUP BY member_card, store_code, item_id
WINDOW shopper AS (PARTITION BY member_card, store_code)
QUALIFY 1 = row_number() OVER (
    shopper ORDER BY round(coalesce(sum(amplitude * weight), 0), 9) DESC, item_id
)
