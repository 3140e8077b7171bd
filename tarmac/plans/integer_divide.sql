-- Known arrival delays in whole hours, truncated toward zero.
SELECT src_file, line_no, d AS arr_delay, (d // 60)::INTEGER AS quotient FROM (
  SELECT src_file, line_no,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
) WHERE d IS NOT NULL
