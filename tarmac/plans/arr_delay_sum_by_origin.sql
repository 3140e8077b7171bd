-- Late arrival minutes per origin.
WITH f AS (
  SELECT origin,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
)
SELECT origin, sum(d)::BIGINT AS total_delay FROM f WHERE d > 0 GROUP BY origin
