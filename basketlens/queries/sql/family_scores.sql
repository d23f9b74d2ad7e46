-- uses: family_master
WITH scaled AS (
    SELECT family_chn_name, CAST(rating AS DOUBLE) AS score,
           (score - min(score) OVER ()) / nullif(max(score) OVER () - min(score) OVER (), 0)
               AS n_score
    FROM family_ratings
)
SELECT family_master.*, coalesce(score, 0) AS score, coalesce(n_score, 0) AS n_score
FROM family_master LEFT JOIN scaled USING (family_chn_name)
