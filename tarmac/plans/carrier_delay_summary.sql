-- Known-delay flights, late minutes and truncated mean per carrier.
WITH f AS (
  SELECT carrier,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
), g AS (
  SELECT carrier, count(*)::BIGINT AS n_flights,
         coalesce(sum(CASE WHEN d > 0 THEN d END), 0)::BIGINT AS total_delay
  FROM f WHERE d IS NOT NULL GROUP BY carrier
)
SELECT carrier, n_flights, total_delay, (total_delay // n_flights)::BIGINT AS avg_delay FROM g
