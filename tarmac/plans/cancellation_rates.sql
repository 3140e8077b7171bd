-- Per flight month and origin: flights, cancellations, diversions and the most frequent cancellation code.
WITH r AS (
  SELECT TRY_CAST(trim(month, ' ') AS INTEGER) AS month, origin,
         trim(cancelled, ' ') = '1' AS c, trim(diverted, ' ') = '1' AS dv,
         trim(cancellation_code, ' ') AS code
  FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND regexp_full_match(trim(month, ' '), '[0-9]+')
), codes AS (
  SELECT month, origin, code, count(*) AS n FROM r
  WHERE c AND code IS NOT NULL AND code <> '' GROUP BY ALL
), top AS (
  SELECT month, origin, code FROM (
    SELECT *, row_number() OVER (PARTITION BY month, origin ORDER BY n DESC, code COLLATE "binary") AS k FROM codes
  ) WHERE k = 1
), g AS (
  SELECT month, origin, count(*)::BIGINT AS n_flights,
         count(*) FILTER (WHERE c)::BIGINT AS n_cancelled,
         count(*) FILTER (WHERE dv)::BIGINT AS n_diverted
  FROM r GROUP BY month, origin
)
SELECT g.month, g.origin, g.n_flights, g.n_cancelled, g.n_diverted, top.code AS top_cancellation_code
FROM g LEFT JOIN top ON g.month IS NOT DISTINCT FROM top.month AND g.origin IS NOT DISTINCT FROM top.origin
