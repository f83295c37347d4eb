-- uses: judged_lines
SELECT object_key, line_no, reason, line_text FROM judged_lines WHERE reason IS NOT NULL
