-- Each flight record once: the copy delivered first (received_at, src_file, line_no).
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
