-- Each aircraft's truncated mean clamped delay paired with every registry age of its tail.
WITH f AS (
  SELECT tail_num,
         CASE WHEN regexp_full_match(trim(arr_delay, ' '), '-?[0-9]+')
              THEN TRY_CAST(trim(arr_delay, ' ') AS INTEGER) END AS d
  FROM ontime_rows
), m AS (
  SELECT tail_num, (sum(CASE WHEN d < 0 THEN 0 ELSE d END) // count(*))::BIGINT AS avg_delay
  FROM f WHERE d IS NOT NULL GROUP BY tail_num
), p AS (
  SELECT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM plane_lines
), g AS (
  SELECT fl[1] AS tail_num, (2008 - TRY_CAST(trim(fl[9], ' ') AS INTEGER))::INTEGER AS age
  FROM p WHERE regexp_full_match(trim(fl[9], ' '), '[0-9]+')
)
SELECT m.tail_num, m.avg_delay, g.age FROM m JOIN g ON m.tail_num = g.tail_num
