-- Typed aircraft registry: every line except the header, parsed as quoted CSV.
WITH p AS (
  SELECT src_file, line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM plane_lines
)
SELECT src_file, line_no, fl[1] AS tail_num, fl[2] AS owner_type, fl[3] AS manufacturer,
       fl[4] AS issue_date, fl[5] AS model, fl[6] AS status, fl[7] AS aircraft_type,
       fl[8] AS engine_type,
       CASE WHEN regexp_full_match(trim(fl[9], ' '), '[0-9]+')
            THEN TRY_CAST(trim(fl[9], ' ') AS INTEGER) END AS build_year
FROM p WHERE fl[1] IS DISTINCT FROM 'tailnum'
