-- Lines the load rejects, per file and reason.
WITH r AS (
  SELECT src_file,
         CASE
           WHEN NOT coalesce(regexp_full_match(trim(year, ' '), '[0-9]+'), false) THEN 'header'
           WHEN NOT (arr_delay IS NULL OR regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
                     OR trim(arr_delay, ' ') IN ('NA', '')) THEN 'bad_arr_delay'
           WHEN NOT (dep_delay IS NULL OR regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+')
                     OR trim(dep_delay, ' ') IN ('NA', '')) THEN 'bad_dep_delay'
         END AS reason
  FROM ontime_rows
)
SELECT src_file, reason, count(*)::BIGINT AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY ALL
