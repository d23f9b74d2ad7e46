-- uses: decile_scores
WITH placed AS (
    SELECT *,
           (f_score + d_score - 1.05) ** 2 / 0.125 + (f_score - d_score - 0.95) ** 2 / 0.72 AS e,
           0.75 - 1.7 * p_score AS cut
    FROM decile_scores
)
SELECT member_card, city_code, store_code, ticket_num, d_score, f_score, p_score,
       IF(1 - e BETWEEN 0 AND 1, 1 - e, 0) AS s_score,
       IF(1 - d_score / cut BETWEEN 0 AND 1, 1 - d_score / cut, 0) AS q_score,
       (e <= 1) IS TRUE AS smart_shopper,
       (value_d > 0.75) IS TRUE AS bargain,
       (value_f > 0.75) IS TRUE AS finest,
       (p_score >= 0.75) IS TRUE AS pleasure,
       (d_score <= cut) IS TRUE AS quick
FROM placed
