-- Spearman rank correlation of age with truncated mean delay, ties at their average rank.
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
), pts AS (
  SELECT m.avg_delay::DOUBLE AS y, g.age::DOUBLE AS x FROM m JOIN g ON m.tail_num = g.tail_num
)
, ranked AS (
  SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM pts
)
SELECT count(*)::BIGINT AS n_planes,
       CASE WHEN count(*) >= 2 AND var_pop(rx) > 0 AND var_pop(ry) > 0 THEN corr(ry, rx) END AS spearman_r
FROM ranked
