-- Known-delay flights, late minutes and truncated mean per flight month and origin.
WITH f AS (
  SELECT TRY_CAST(trim(month, ' ') AS INTEGER) AS month, origin,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
  WHERE regexp_full_match(trim(month, ' '), '[0-9]+')
), g AS (
  SELECT month, origin, count(*)::BIGINT AS n_flights,
         coalesce(sum(CASE WHEN d > 0 THEN d END), 0)::BIGINT AS total_delay
  FROM f WHERE d IS NOT NULL GROUP BY month, origin
)
SELECT month, origin, n_flights, total_delay, (total_delay // n_flights)::BIGINT AS avg_delay FROM g
