-- Airport and registry files as plain lines.
SELECT 'airport' AS source, NULL::VARCHAR AS src_file, line_no, line AS value FROM airport_lines
UNION ALL
SELECT 'plane' AS source, src_file, line_no, line AS value FROM plane_lines
