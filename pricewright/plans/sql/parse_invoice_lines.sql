-- Typed fields, null where the text is a missing-value marker or unreadable.
-- uses: delivered_lines as raw_lines
WITH constants AS (
    SELECT
        ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#NA', '#N/A',
         '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS markers
), typed AS (
    SELECT
        line_id, invoice, stockcode, description, country,
        list_transform([quantity, price, customer_id], lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN try_cast(trim(text, ' ') AS DOUBLE)
        END) AS numbers,
        CASE
            WHEN regexp_matches(invoicedate, ' (2[4-9]|[3-9][0-9]):|:[6-9][0-9]') THEN NULL
            WHEN regexp_full_match(invoicedate, ' *\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)? *')
            THEN try_strptime(trim(invoicedate, ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
            WHEN regexp_full_match(invoicedate, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d(:\d\d)? *')
            THEN try_strptime(trim(invoicedate, ' '), ['%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M'])
        END AS moment
    FROM raw_lines
)
SELECT
    line_id,
    CASE WHEN NOT list_contains(markers, invoice) THEN invoice END AS invoice,
    CASE WHEN NOT list_contains(markers, stockcode) THEN stockcode END AS stockcode,
    CASE WHEN NOT list_contains(markers, description) THEN description END AS description,
    CASE WHEN isfinite(numbers[1]) THEN numbers[1] END AS quantity,
    CASE WHEN year(moment) >= 1 THEN moment END AS invoicedate,
    CASE WHEN isfinite(numbers[2]) THEN numbers[2] END AS price,
    CASE WHEN abs(numbers[3]) < 2 ** 53 THEN trunc(numbers[3])::BIGINT::VARCHAR END AS customer_id,
    CASE WHEN NOT list_contains(markers, country) THEN country END AS country
FROM typed, constants
