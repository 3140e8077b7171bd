-- Each flight once, with the names of its airports and the maker and build year of its aircraft.
WITH f AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
           PARTITION BY year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time,
                        crs_arr_time, carrier, flight_num, tail_num, actual_elapsed, crs_elapsed,
                        air_time, arr_delay, dep_delay, origin, dest, distance, taxi_in, taxi_out,
                        cancelled, cancellation_code, diverted, carrier_delay, weather_delay,
                        nas_delay, security_delay, late_aircraft_delay
           ORDER BY received_at, src_file, line_no) AS rn
  FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
) WHERE rn = 1
), a AS (
  SELECT fl[1] AS code, arg_min(struct_pack(v := fl[2]), line_no).v AS name FROM (SELECT line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl FROM airport_lines) WHERE fl[1] <> '' GROUP BY 1
), p AS (
  SELECT fl[1] AS code, arg_min(fl, (src_file, line_no)) AS fl FROM (SELECT src_file, line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl FROM plane_lines) WHERE fl[1] <> '' GROUP BY 1
)
SELECT f.src_file, f.line_no,
       CASE WHEN regexp_full_match(trim(f.month, ' '), '[0-9]+') AND regexp_full_match(trim(f.day_of_month, ' '), '[0-9]+')
            THEN TRY_CAST(lpad(trim(f.year, ' '), 4, '0') || '-' || trim(f.month, ' ') || '-' || trim(f.day_of_month, ' ') AS DATE) END AS flight_date,
       f.carrier, f.tail_num, f.origin, o.name AS origin_name, f.dest, d.name AS dest_name,
       CASE WHEN regexp_full_match(trim(f.dep_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(f.dep_delay, ' ') AS INTEGER) END AS dep_delay,
       CASE WHEN regexp_full_match(trim(f.arr_delay, ' '), '-?[0-9]+') THEN TRY_CAST(trim(f.arr_delay, ' ') AS INTEGER) END AS arr_delay,
       p.fl[3] AS manufacturer, CASE WHEN regexp_full_match(trim(p.fl[9], ' '), '[0-9]+') THEN TRY_CAST(trim(p.fl[9], ' ') AS INTEGER) END AS build_year
FROM f LEFT JOIN a o ON o.code = f.origin LEFT JOIN a d ON d.code = f.dest LEFT JOIN p ON p.code = f.tail_num
