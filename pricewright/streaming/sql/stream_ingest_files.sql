-- The clean lines of the exports whose header has every required column.
-- uses: clean_file_lines, audit_invoice_files
SELECT * FROM clean_file_lines WHERE file_id IN (SELECT file_id FROM audit_invoice_files WHERE missing_columns = '')
