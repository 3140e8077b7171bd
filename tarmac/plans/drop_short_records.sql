-- Registry lines with more than one field after the naive split.
WITH s AS (
  SELECT src_file, line_no, line,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END::INTEGER AS n_fields
  FROM plane_lines
)
SELECT * FROM s WHERE n_fields > 1
