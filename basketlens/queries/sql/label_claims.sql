-- Flagged rows with their values, and with the labels that their scores allow.
-- uses: segment_flags, customer_value
WITH compared AS (
    SELECT *, coalesce(d_score, -1) AS d, coalesce(f_score, -1) AS f, coalesce(p_score, -1) AS p
    FROM segment_flags JOIN customer_value USING (member_card, city_code, store_code, ticket_num)
)
SELECT * EXCLUDE (d, f, p),
       struct_pack(
           smart := s_score > p AND s_score >= q_score,
           finest := f > q_score AND f > p AND f > d,
           bargain := d_score IS NOT NULL AND d >= p AND d >= f,
           quick := q_score >= p
       ) AS allowed
FROM compared
