-- Truncated mean late minutes per origin, named by every airport line listing the code.
WITH f AS (
  SELECT origin,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
), m AS (
  SELECT origin, sum(CASE WHEN d > 0 THEN d END)::BIGINT AS s, count(*)::BIGINT AS n
  FROM f WHERE d IS NOT NULL GROUP BY origin
), a AS (
  SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM airport_lines WHERE line <> ''
)
SELECT a.fl[2] AS airport, (m.s // m.n)::BIGINT AS avg_delay
FROM m JOIN a ON m.origin = a.fl[1]
WHERE m.s IS NOT NULL
