-- uses: numbered_records
SELECT * EXCLUDE (line_no) FROM numbered_records
