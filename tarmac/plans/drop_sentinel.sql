-- Flight rows whose arrival delay text is not exactly NA.
SELECT src_file, line_no, origin, arr_delay FROM ontime_rows
WHERE arr_delay IS NULL OR arr_delay <> 'NA'
