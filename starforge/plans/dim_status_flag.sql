-- Observed combinations of the four record flags, numbered in code point order, NULLs first.
WITH tuples AS (
    SELECT DISTINCT entdepa AS arrival_flag, entdepd AS departure_flag,
           entdepu AS update_flag, matflag AS match_flag
    FROM arrival_records
)
SELECT *, CAST(row_number() OVER (ORDER BY arrival_flag NULLS FIRST, departure_flag NULLS FIRST,
                                  update_flag NULLS FIRST, match_flag NULLS FIRST) AS INTEGER) AS status_flag_id
FROM tuples
