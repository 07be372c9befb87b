SELECT file_name, line_no, arrived_at, line, s,
       json_valid(s) AND starts_with(s, '{') AS is_object,
       CASE WHEN json_valid(s) AND starts_with(s, '{') THEN json_type(s, '$.asin') END AS t_asin,
       CASE WHEN json_valid(s) AND starts_with(s, '{') THEN json_type(s, '$.overall') END AS t_overall,
       CASE WHEN json_valid(s) AND starts_with(s, '{') THEN json_type(s, '$.reviewText') END AS t_text
FROM (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, arrived_at, line,
             regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS s
      FROM review_lines)
