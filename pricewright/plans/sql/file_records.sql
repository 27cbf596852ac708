-- The fields of every record beside its file's header, which is record 0.
-- uses: decoded_files
WITH texts AS (
    SELECT file_id, regexp_extract_all(text, '(?:"[^"]*"|[^"\r\n]|\r+[^"\r\n])+') AS records FROM decoded_files
), records AS (
    SELECT file_id, generate_subscripts(records, 1) - 1 AS record_no, unnest(records) AS record FROM texts
), split AS (
    SELECT
        file_id,
        record_no,
        list_transform(
            regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
            lambda field: CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
        ) AS fields
    FROM records
)
SELECT
    split.*,
    list_transform(
        head.fields, lambda name: replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_')
    ) AS header
FROM split JOIN split AS head ON head.file_id = split.file_id AND head.record_no = 0
