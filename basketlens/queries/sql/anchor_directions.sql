-- One row per anchor pair and dimension; the pairs are the 16 smallest ids, two at a time.
-- uses: unit_vectors
WITH anchors AS (
    SELECT *, row_number() OVER (ORDER BY vec_id) AS place FROM unit_vectors QUALIFY place <= 16
), steps AS (
    SELECT low.vec_id AS low_id, high.vec_id AS high_id, CAST(dimension AS INTEGER) AS dimension,
           high.unit[dimension + 1] - low.unit[dimension + 1] AS step
    FROM anchors AS low JOIN anchors AS high ON high.place = low.place + 1,
         range(64) AS dimensions (dimension)
    WHERE low.place % 2 = 1
)
SELECT low_id, high_id, dimension,
       coalesce(step / nullif(sqrt(sum(step * step) OVER (PARTITION BY low_id)), 0), 0) AS component
FROM steps
