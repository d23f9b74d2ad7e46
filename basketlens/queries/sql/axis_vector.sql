-- uses: anchor_directions
SELECT dimension, avg(component) AS component FROM anchor_directions GROUP BY dimension
