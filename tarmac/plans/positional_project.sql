-- Flight fields 16 and 14 by position.
SELECT origin, arr_delay AS arr_delay_text FROM ontime_rows
