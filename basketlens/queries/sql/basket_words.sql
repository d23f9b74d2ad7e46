-- Every word of both axes' baskets, with its place in the basket from 0.
-- uses: training_extract
WITH raw AS (
    SELECT *, 'finest' AS axis, brand_family AS text, '[''",]' AS dropped FROM training_extract
    UNION ALL
    SELECT *, 'pleasure', family_chn_name, '[''",，]' FROM training_extract
), cleaned AS (
    SELECT *,
           regexp_replace(
               regexp_replace(text, '\A[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+\z', '', 'g'),
               dropped, '', 'g'
           ) AS word
    FROM raw
)
SELECT axis, store_code, member_card, word,
       row_number() OVER (
           PARTITION BY axis, store_code, member_card
           ORDER BY trxn_time NULLS LAST, ticket_id, item_id, word
       ) - 1 AS place
FROM cleaned
WHERE word <> ''
