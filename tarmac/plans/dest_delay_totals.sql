-- Late departure and late arrival minutes per destination, each NULL when none.
WITH f AS (
  SELECT dest,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(dep_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
)
SELECT dest,
       sum(CASE WHEN d > 0 THEN d END)::BIGINT AS dep_delay_total,
       sum(CASE WHEN a > 0 THEN a END)::BIGINT AS arr_delay_total
FROM f WHERE a > 0 OR d > 0 GROUP BY dest
