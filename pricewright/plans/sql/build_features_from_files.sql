-- The feature table of all exports taken as one ledger.
-- uses: exported_lines as raw_lines, build_features
SELECT line_id.file_id, line_id.record_no, * EXCLUDE (line_id) FROM build_features
