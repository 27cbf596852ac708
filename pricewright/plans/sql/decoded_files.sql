-- Each export as text.
SELECT
    file_id,
    CASE WHEN try(decode(content)) IS NULL THEN 'ISO-8859-1' ELSE 'UTF-8' END AS encoding,
    coalesce(
        regexp_replace(try(decode(content)), '^\x{FEFF}', ''),
        array_to_string(
            list_transform(regexp_extract_all(hex(content), '..'), lambda code: chr(('0x' || code)::INTEGER)), ''
        )
    ) AS text
FROM invoice_files
