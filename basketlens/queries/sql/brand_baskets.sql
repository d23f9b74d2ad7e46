-- uses: basket_words
SELECT store_code, member_card, CAST(place // 10000 AS INTEGER) AS piece,
       CAST(count(*) AS INTEGER) AS n_words, list(word ORDER BY place) AS words
FROM basket_words
WHERE axis = 'finest'
GROUP BY store_code, member_card, piece
