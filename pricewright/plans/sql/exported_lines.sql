-- The records of the exports as raw lines, identified by file and record.
-- uses: read_invoice_files
SELECT {'file_id': file_id, 'record_no': record_no} AS line_id, * EXCLUDE (file_id, record_no) FROM read_invoice_files
