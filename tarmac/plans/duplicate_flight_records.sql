-- Flight records (all 29 fields, NULL equal to NULL) delivered more than once.
SELECT year, month, day_of_month, carrier, flight_num, tail_num, origin, dest, crs_dep_time,
       count(*)::BIGINT AS n_copies,
       count(DISTINCT (src_file, line_no))::BIGINT AS n_lines
FROM ontime_rows
WHERE regexp_full_match(trim(year, ' '), '[0-9]+')
GROUP BY year, month, day_of_month, day_of_week, dep_time, crs_dep_time, arr_time, crs_arr_time,
         carrier, flight_num, tail_num, actual_elapsed, crs_elapsed, air_time, arr_delay, dep_delay,
         origin, dest, distance, taxi_in, taxi_out, cancelled, cancellation_code, diverted,
         carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
HAVING count(*) > 1
