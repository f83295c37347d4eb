-- uses: split_lines, csv_header_audit
-- The data lines of usable exports, each with its header and the reason why it is no record, if any.
SELECT line.*, head.fields AS header,
       CASE WHEN line.line_text = '' THEN 'blank'
            WHEN len(line.fields) IS DISTINCT FROM len(head.fields) THEN 'shape'
            WHEN line.fields[list_position(head.fields, 'ResponseId')] = 'ResponseId' THEN 'header'
            WHEN NOT regexp_full_match(line.fields[list_position(head.fields, 'ResponseId')], '[0-9]{1,18}')
                THEN 'bad_id' END AS reason
FROM split_lines line
JOIN split_lines head ON head.object_key = line.object_key AND head.is_header
WHERE NOT line.is_header AND line.object_key IN (SELECT object_key FROM csv_header_audit WHERE status = 'ok')
