-- Flight rows whose arrival delay is known and above zero.
SELECT * FROM (
  SELECT src_file, line_no, origin, dest, tail_num,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS arr_delay_min
  FROM ontime_rows
) WHERE arr_delay_min > 0
