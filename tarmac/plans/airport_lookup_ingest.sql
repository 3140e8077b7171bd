-- Typed airport lookup: every non-empty line except the header, parsed as quoted CSV.
WITH a AS (
  SELECT line_no, list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fl
  FROM airport_lines WHERE line <> ''
)
SELECT line_no, fl[1] AS iata, fl[2] AS airport, fl[3] AS city, fl[4] AS state, fl[5] AS country,
       TRY_CAST(trim(fl[6], ' ') AS DOUBLE) AS lat, TRY_CAST(trim(fl[7], ' ') AS DOUBLE) AS lon
FROM a WHERE fl[1] IS DISTINCT FROM 'iata'
