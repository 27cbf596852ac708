-- The clean lines of all exports.
-- uses: exported_lines as raw_lines, clean_invoice_lines
SELECT line_id.file_id, line_id.record_no, * EXCLUDE (line_id) FROM clean_invoice_lines
