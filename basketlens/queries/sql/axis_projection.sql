-- uses: unit_vectors, axis_vector
WITH scored AS (
    SELECT vec_id, sum(unit[dimension + 1] * component ORDER BY dimension) AS score
    FROM unit_vectors, axis_vector
    GROUP BY vec_id
)
SELECT *,
       coalesce(
           (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0), 0
       ) AS n_score
FROM scored
