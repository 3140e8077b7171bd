-- Arrival delay text as INT and DOUBLE, flagged missing or unreadable.
WITH c AS (
  SELECT src_file, line_no, arr_delay,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS delay_int,
         (arr_delay IS NULL OR trim(arr_delay, ' ') = '' OR arr_delay = 'NA') AS is_missing
  FROM ontime_rows
)
SELECT src_file, line_no, arr_delay, delay_int, delay_int::DOUBLE AS delay_double, is_missing,
       (delay_int IS NULL AND NOT is_missing) AS is_junk
FROM c
