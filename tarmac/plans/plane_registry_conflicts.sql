-- Tails on several registry lines with at least two different build years.
WITH p AS (
  SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM plane_lines
), t AS (
  SELECT fl[1] AS tail_num,
         CASE WHEN regexp_full_match(trim(fl[9], ' '), '[0-9]+')
              THEN TRY_CAST(trim(fl[9], ' ') AS INTEGER) END AS year
  FROM p WHERE fl[1] IS DISTINCT FROM 'tailnum'
)
SELECT tail_num, count(*)::BIGINT AS n_lines,
       list_sort(list_distinct(list(year) FILTER (WHERE year IS NOT NULL))) AS years
FROM t GROUP BY tail_num
HAVING count(DISTINCT year) >= 2
