-- Age in 2008 for every registry line whose field 8 is a number.
WITH p AS (
  SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM plane_lines
)
SELECT fl[1] AS tail_num, (2008 - TRY_CAST(trim(fl[9], ' ') AS INTEGER))::INTEGER AS age
FROM p WHERE regexp_full_match(trim(fl[9], ' '), '[0-9]+')
