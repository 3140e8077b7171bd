-- Per airport: known taxi-out minutes of departures and taxi-in minutes of arrivals, with their means.
WITH r AS (
  SELECT origin, dest,
         CASE WHEN regexp_full_match(trim(taxi_out, ' '), '-?[0-9]+') THEN TRY_CAST(trim(taxi_out, ' ') AS INTEGER) END AS t_out,
         CASE WHEN regexp_full_match(trim(taxi_in, ' '), '-?[0-9]+') THEN TRY_CAST(trim(taxi_in, ' ') AS INTEGER) END AS t_in
  FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
), o AS (
  SELECT origin AS airport, count(*)::BIGINT AS n_taxi_out, avg(t_out) AS avg_taxi_out
  FROM r WHERE origin IS NOT NULL AND t_out IS NOT NULL GROUP BY origin
), i AS (
  SELECT dest AS airport, count(*)::BIGINT AS n_taxi_in, avg(t_in) AS avg_taxi_in
  FROM r WHERE dest IS NOT NULL AND t_in IS NOT NULL GROUP BY dest
)
SELECT coalesce(o.airport, i.airport) AS airport, o.n_taxi_out, o.avg_taxi_out, i.n_taxi_in, i.avg_taxi_in
FROM o FULL OUTER JOIN i ON o.airport = i.airport
