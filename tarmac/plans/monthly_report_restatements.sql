-- Monthly figure per origin after each delivery that brought known delays, and its change.
WITH f AS (
  SELECT received_at, TRY_CAST(trim(month, ' ') AS INTEGER) AS month, origin, TRY_CAST(trim(arr_delay, ' ') AS INTEGER) AS d
  FROM ontime_rows WHERE regexp_full_match(trim(month, ' '), '[0-9]+') AND regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
), g AS (
  SELECT received_at, month, origin, count(d)::BIGINT AS n_new FROM f GROUP BY ALL HAVING count(d) > 0
), h AS (
  SELECT g.*, count(f.d)::BIGINT AS n_flights, (coalesce(sum(f.d) FILTER (WHERE f.d > 0), 0) // count(f.d))::BIGINT AS avg_delay
  FROM g JOIN f ON f.month IS NOT DISTINCT FROM g.month AND f.origin IS NOT DISTINCT FROM g.origin AND f.received_at <= g.received_at
  GROUP BY g.received_at, g.month, g.origin, g.n_new
)
SELECT received_at, month, origin, n_new, n_flights, avg_delay,
       avg_delay - lag(avg_delay) OVER (PARTITION BY month, origin ORDER BY received_at) AS change FROM h
