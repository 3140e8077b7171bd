-- The first five flight lines in file order.
SELECT src_file, line_no, arr_delay, dep_delay, origin, dest FROM ontime_rows
ORDER BY src_file COLLATE "binary", line_no, received_at
LIMIT 5
