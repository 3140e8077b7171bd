-- Registry lines split at every comma with trailing empty fields dropped.
WITH s AS (
  SELECT src_file, line_no,
         CASE WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM plane_lines
)
SELECT src_file, line_no, fields, len(fields)::INTEGER AS n_fields,
       CASE WHEN len(fields) > 0 THEN fields[len(fields)] END AS last_field
FROM s
