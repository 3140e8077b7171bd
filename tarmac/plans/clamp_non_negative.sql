-- Known arrival delays with negatives replaced by zero.
SELECT src_file, line_no, d AS arr_delay, CASE WHEN d < 0 THEN 0 ELSE d END AS clamped FROM (
  SELECT src_file, line_no,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
) WHERE d IS NOT NULL
