-- Tail numbers flown but listed on no registry line.
WITH reg AS (
  SELECT DISTINCT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END)[1] AS tail_num
  FROM plane_lines
)
SELECT tail_num, count(*)::BIGINT AS n_rows
FROM ontime_rows
WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND tail_num IS NOT NULL
  AND tail_num NOT IN (SELECT tail_num FROM reg WHERE tail_num IS NOT NULL)
GROUP BY tail_num
