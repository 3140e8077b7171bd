-- Known arrival delays in 15-minute buckets.
WITH f AS (
  SELECT CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
)
SELECT (15 * floor(d / 15.0))::INTEGER AS bucket_start, count(*)::BIGINT AS n_rows
FROM f WHERE d IS NOT NULL GROUP BY 1
