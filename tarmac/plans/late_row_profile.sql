-- Rows per delivery file and flight month, with the earliest arrival time.
SELECT src_file,
       TRY_CAST(trim(year, ' ') AS INTEGER) AS flight_year,
       TRY_CAST(trim(month, ' ') AS INTEGER) AS flight_month,
       count(*)::BIGINT AS n_rows,
       min(received_at) AS first_received
FROM ontime_rows
WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND regexp_full_match(trim(month, ' '), '[0-9]+')
GROUP BY ALL
