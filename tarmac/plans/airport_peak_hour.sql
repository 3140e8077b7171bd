-- Per airport the most take-offs and landings in any 60 minutes, and the first movement that opens such a span.
WITH f AS (
  SELECT DISTINCT * EXCLUDE (src_file, line_no, received_at) FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND regexp_full_match(trim(month, ' '), '[0-9]+') AND regexp_full_match(trim(day_of_month, ' '), '[0-9]+')
    AND regexp_full_match(trim(crs_dep_time, ' '), '[0-9]+') AND regexp_full_match(trim(crs_arr_time, ' '), '[0-9]+')
), n AS (
  SELECT origin, dest, TRY_CAST(trim(crs_dep_time, ' ') AS INTEGER) AS t, TRY_CAST(trim(crs_arr_time, ' ') AS INTEGER) AS u,
         TRY_CAST(lpad(trim(year, ' '), 4, '0') || '-' || trim(month, ' ') || '-' || trim(day_of_month, ' ') AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(dep_delay, ' ') AS INTEGER) END AS d
  FROM f
), g AS (
  SELECT *, day + to_minutes(t // 100 * 60 + t % 100) AS dep_at, day + to_minutes(u // 100 * 60 + u % 100 + CASE WHEN u < t THEN 1440 ELSE 0 END) AS arr_at
  FROM n WHERE day IS NOT NULL AND t < 2400 AND t % 100 < 60 AND u < 2400 AND u % 100 < 60
), m AS (
  SELECT origin AS airport, dep_at + to_minutes(d) AS moved_at FROM g WHERE origin IS NOT NULL AND d IS NOT NULL
  UNION ALL SELECT dest, arr_at + to_minutes(a) FROM g WHERE dest IS NOT NULL AND a IS NOT NULL
), s AS (
  SELECT airport, moved_at, count(*) OVER (PARTITION BY airport ORDER BY moved_at RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTES FOLLOWING) AS n FROM m
), p AS (SELECT airport, max(n) AS n FROM s GROUP BY airport)
SELECT airport, min(moved_at)::TIMESTAMP AS peak_start, n::BIGINT AS n_movements FROM s JOIN p USING (airport, n) GROUP BY airport, n
