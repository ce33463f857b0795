SELECT file_name, line_no, reason FROM /*LINE_OUTCOMES*/ WHERE reason IS NOT NULL
