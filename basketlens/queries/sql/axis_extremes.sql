-- uses: axis_projection
SELECT side,
       CAST(row_number() OVER (PARTITION BY side ORDER BY sign * rounded, vec_id) AS INTEGER)
           AS position,
       vec_id, rounded AS score
FROM (SELECT vec_id, round(score, 9) AS rounded FROM axis_projection),
     (VALUES ('high', -1), ('low', 1)) AS sides (side, sign)
QUALIFY position <= 20
