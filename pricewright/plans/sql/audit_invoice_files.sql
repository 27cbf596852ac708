-- How each export is read and how many of its records are usable.
-- uses: exported_lines as raw_lines, clean_invoice_lines
WITH shapes AS (
    SELECT
        file_id,
        any_value(header) AS names,
        max(record_no) AS n_records,
        count(*) FILTER (len(fields) <> len(header)) AS n_ragged
    FROM file_records
    GROUP BY file_id
), usable AS (
    SELECT line_id.file_id AS file_id, count(*) AS n_clean FROM clean_invoice_lines GROUP BY ALL
)
SELECT
    file_id,
    encoding,
    coalesce(array_to_string(names, ','), '') AS header,
    coalesce(array_to_string(list_filter(
        ['customer_id', 'invoice', 'invoicedate', 'price', 'quantity', 'stockcode'],
        lambda name: NOT list_contains(coalesce(names, []), name)
    ), ','), '') AS missing_columns,
    coalesce(n_records, 0) AS n_records,
    coalesce(n_ragged, 0) AS n_ragged,
    coalesce(n_clean, 0) AS n_clean
FROM decoded_files LEFT JOIN shapes USING (file_id) LEFT JOIN usable USING (file_id)
