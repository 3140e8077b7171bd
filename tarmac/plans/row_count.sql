-- Every delivered flight row.
SELECT count(*)::BIGINT AS n_rows FROM ontime_rows
