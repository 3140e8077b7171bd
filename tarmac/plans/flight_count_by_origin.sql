-- Flights with a known arrival delay per origin.
WITH f AS (
  SELECT origin,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
)
SELECT origin, count(*)::BIGINT AS n_flights FROM f WHERE d IS NOT NULL GROUP BY origin
