-- uses: unit_vectors, anchor_directions, axis_projection
WITH components AS (
    SELECT own.low_id, own.high_id, dimension, own.component, avg(other.component) AS reduced
    FROM anchor_directions AS own JOIN anchor_directions AS other USING (dimension)
    WHERE other.low_id <> own.low_id
    GROUP BY ALL
), trials AS (
    SELECT low_id, high_id, list(reduced ORDER BY dimension) AS reduced_axis,
           sum(component * reduced) / nullif(sqrt(sum(component ** 2) * sum(reduced ** 2)), 0)
               AS agreement
    FROM components
    GROUP BY low_id, high_id
), shifts AS (
    SELECT low_id, high_id, agreement, abs(score - list_dot_product(unit, reduced_axis)) AS shift
    FROM trials, unit_vectors JOIN axis_projection USING (vec_id)
)
SELECT low_id, high_id, agreement, avg(shift) AS mean_shift, max(shift) AS max_shift
FROM shifts
GROUP BY ALL
