-- Late arrival and departure minutes per destination, named by every airport line listing it.
WITH f AS (
  SELECT dest,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS a,
         CASE WHEN regexp_full_match(trim(dep_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(dep_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
), t AS (
  SELECT dest,
         sum(CASE WHEN a > 0 THEN a END)::BIGINT AS arr_total,
         sum(CASE WHEN d > 0 THEN d END)::BIGINT AS dep_total
  FROM f WHERE a > 0 OR d > 0 GROUP BY dest
), l AS (
  SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM airport_lines WHERE line <> ''
)
SELECT l.fl[2] AS airport, t.arr_total, t.dep_total
FROM t JOIN l ON t.dest = l.fl[1]
