-- Per airport the planned changes between two flights, and those with less than 30 minutes left in fact.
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
), k AS (SELECT * FROM g WHERE origin IS NOT NULL AND dest IS NOT NULL AND a IS NOT NULL AND d IS NOT NULL)
SELECT i.dest AS airport, count(*)::BIGINT AS n_connections,
       count(*) FILTER (WHERE o.dep_at + to_minutes(o.d) < i.arr_at + to_minutes(i.a + 30))::BIGINT AS n_missed
FROM k i JOIN k o ON o.origin = i.dest AND o.dest <> i.origin AND o.dep_at BETWEEN i.arr_at + INTERVAL 30 MINUTES AND i.arr_at + INTERVAL 180 MINUTES
GROUP BY i.dest
