SELECT file_name, line_no, arrived_at, reason, line FROM {{checked_lines}} WHERE reason IS NOT NULL
