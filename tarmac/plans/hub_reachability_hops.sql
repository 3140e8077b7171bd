-- Fewest legs from the busiest origin to every airport reachable from it.
WITH RECURSIVE rec AS (
  SELECT origin, dest FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND origin IS NOT NULL AND dest IS NOT NULL
), edges AS (
  SELECT DISTINCT origin AS src, dest AS dst FROM rec
), hub AS (
  SELECT origin AS airport FROM rec GROUP BY origin
  ORDER BY count(*) DESC, origin COLLATE "binary" ASC LIMIT 1
), n AS (
  SELECT count(*) AS nodes FROM (SELECT src FROM edges UNION SELECT dst FROM edges)
), walk(airport, hops) AS (
  SELECT airport, 0 FROM hub
  UNION
  SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON w.airport = e.src
  WHERE w.hops < (SELECT nodes FROM n)
)
SELECT airport, min(hops)::INTEGER AS hops FROM walk GROUP BY airport
