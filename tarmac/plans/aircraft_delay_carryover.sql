-- Per airport: pairs of a flight and the aircraft's flight before it, by late arrival and late departure.
WITH f AS (
  SELECT DISTINCT * EXCLUDE (src_file, line_no, received_at) FROM ontime_rows
  WHERE tail_num <> '' AND regexp_full_match(trim(year, ' '), '[0-9]+') AND regexp_full_match(trim(month, ' '), '[0-9]+')
    AND regexp_full_match(trim(day_of_month, ' '), '[0-9]+') AND regexp_full_match(trim(crs_dep_time, ' '), '[0-9]+')
), n AS (
  SELECT tail_num, origin, dest, TRY_CAST(trim(crs_dep_time, ' ') AS INTEGER) AS t,
         TRY_CAST(lpad(trim(year, ' '), 4, '0') || '-' || trim(month, ' ') || '-' || trim(day_of_month, ' ') AS DATE) AS day,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(dep_delay, ' ') AS INTEGER) END AS d
  FROM f
), g AS (
  SELECT *, day + to_minutes(t // 100 * 60 + t % 100) AS dep_at FROM n WHERE day IS NOT NULL AND t < 2400 AND t % 100 < 60
), p AS (
  SELECT tail_num, dep_at, lag(dep_at) OVER (PARTITION BY tail_num ORDER BY dep_at) AS inbound_at FROM (SELECT DISTINCT tail_num, dep_at FROM g)
)
SELECT o.origin AS airport, count(*)::BIGINT AS n_turnarounds, count(*) FILTER (WHERE i.a > 0)::BIGINT AS n_late_in,
       count(*) FILTER (WHERE o.d > 0)::BIGINT AS n_late_out, count(*) FILTER (WHERE i.a > 0 AND o.d > 0)::BIGINT AS n_late_both
FROM g o JOIN p USING (tail_num, dep_at) JOIN g i ON i.tail_num = o.tail_num AND i.dep_at = p.inbound_at AND i.dest = o.origin
WHERE i.a IS NOT NULL AND o.d IS NOT NULL GROUP BY o.origin
