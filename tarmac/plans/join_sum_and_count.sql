-- Late-minute total and known-delay count per origin that was late.
WITH f AS (
  SELECT origin,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
), s AS (
  SELECT origin, sum(d)::BIGINT AS total_delay FROM f WHERE d > 0 GROUP BY origin
), c AS (
  SELECT origin, count(*)::BIGINT AS n_flights FROM f WHERE d IS NOT NULL GROUP BY origin
)
SELECT s.origin, s.total_delay, c.n_flights
FROM s JOIN c ON s.origin IS NOT DISTINCT FROM c.origin
