-- Origin and destination codes of flight records that no airport line lists.
WITH listed AS (
  SELECT DISTINCT list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END)[1] AS code
  FROM airport_lines WHERE line <> ''
), used AS (
  SELECT origin AS code, 'origin' AS role FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND origin IS NOT NULL
  UNION ALL
  SELECT dest AS code, 'dest' AS role FROM ontime_rows
  WHERE regexp_full_match(trim(year, ' '), '[0-9]+') AND dest IS NOT NULL
)
SELECT code, role, count(*)::BIGINT AS n_rows
FROM used WHERE code NOT IN (SELECT code FROM listed WHERE code IS NOT NULL)
GROUP BY code, role
