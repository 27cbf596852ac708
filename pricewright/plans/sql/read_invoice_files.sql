-- The usual fields of every data record, found by column name.
-- uses: file_records
SELECT
    file_id,
    record_no,
    nullif(fields[list_position(header, 'invoice')], '') AS invoice,
    nullif(fields[list_position(header, 'stockcode')], '') AS stockcode,
    nullif(fields[list_position(header, 'description')], '') AS description,
    nullif(fields[list_position(header, 'quantity')], '') AS quantity,
    nullif(fields[list_position(header, 'invoicedate')], '') AS invoicedate,
    nullif(fields[list_position(header, 'price')], '') AS price,
    nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
    nullif(fields[list_position(header, 'country')], '') AS country
FROM file_records
WHERE record_no > 0
