-- Lines of the path lists trimmed of control whitespace; a lone slash becomes empty.
WITH t AS (SELECT list_name, line_no, regexp_replace(line, '^[ \t\n\r\x00\x0b]+|[ \t\n\r\x00\x0b]+$', '', 'g') AS v FROM list_lines)
SELECT list_name, line_no, CASE WHEN v = '/' THEN '' ELSE v END AS id FROM t
