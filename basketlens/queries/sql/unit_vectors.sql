WITH usable AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS elements,
           sqrt(list_sum([CAST(x AS DOUBLE) * x FOR x IN embedding])) AS norm
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
)
SELECT vec_id, norm, [IF(norm = 0, 0, x / norm) FOR x IN elements] AS unit FROM usable
