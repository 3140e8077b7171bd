-- Known departure delays and truncated mean late minutes per scheduled departure hour.
WITH f AS (
  SELECT (TRY_CAST(trim(crs_dep_time, ' ') AS INTEGER) // 100)::INTEGER AS hour,
         CASE WHEN regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(dep_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
  WHERE regexp_full_match(trim(crs_dep_time, ' '), '[0-9]+')
), g AS (
  SELECT hour, count(*)::BIGINT AS n_flights,
         coalesce(sum(CASE WHEN d > 0 THEN d END), 0)::BIGINT AS total_delay
  FROM f WHERE d IS NOT NULL AND hour IS NOT NULL GROUP BY hour
)
SELECT hour, n_flights, total_delay, (total_delay // n_flights)::BIGINT AS avg_delay FROM g
