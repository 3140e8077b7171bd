-- First naive field of each airport line with at most one quote removed per side.
WITH r AS (
  SELECT line_no, split_part(line, ',', 1) AS raw FROM airport_lines
)
SELECT line_no, raw, regexp_replace(regexp_replace(raw, '^"', ''), '"$', '') AS stripped FROM r
