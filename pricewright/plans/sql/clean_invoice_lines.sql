-- The lines without a defect.
-- uses: judged_lines
SELECT * EXCLUDE (reason) FROM judged_lines WHERE reason IS NULL
