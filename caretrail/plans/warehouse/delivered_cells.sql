-- One row per data line and declared column: its text, its rounded number, and the rule that it breaks.
WITH declared (table_name, column_name, type, required, max_length) AS (VALUES
    ('visit_occurrence', 'visit_occurrence_id', 'bigint', true, NULL),
    ('visit_occurrence', 'person_id', 'bigint', true, NULL),
    ('visit_occurrence', 'visit_concept_id', 'bigint', true, NULL),
    ('visit_occurrence', 'visit_start_date', 'date', false, NULL),
    ('visit_occurrence', 'visit_start_datetime', 'timestamp_ntz', true, NULL),
    ('visit_occurrence', 'visit_end_date', 'date', false, NULL),
    ('visit_occurrence', 'visit_end_datetime', 'timestamp_ntz', false, NULL),
    ('visit_occurrence', 'visit_type_concept_id', 'bigint', true, NULL),
    ('visit_occurrence', 'provider_id', 'bigint', false, NULL),
    ('visit_occurrence', 'care_site_id', 'bigint', false, NULL),
    ('visit_occurrence', 'visit_source_value', 'string', false, 50),
    ('visit_occurrence', 'visit_source_concept_id', 'bigint', false, NULL),
    ('visit_occurrence', 'admitting_source_concept_id', 'bigint', false, NULL),
    ('visit_occurrence', 'admitting_source_value', 'string', false, 50),
    ('visit_occurrence', 'discharge_to_source_value', 'string', false, 50),
    ('visit_occurrence', 'discharge_to_concept_id', 'bigint', false, NULL),
    ('visit_occurrence', 'preceding_visit_occurrence_id', 'bigint', false, NULL),
    ('drug_exposure', 'drug_exposure_id', 'bigint', false, NULL),
    ('drug_exposure', 'person_id', 'bigint', true, NULL),
    ('drug_exposure', 'drug_concept_id', 'bigint', false, NULL),
    ('drug_exposure', 'drug_exposure_start_date', 'date', false, NULL),
    ('drug_exposure', 'drug_exposure_start_datetime', 'timestamp_ntz', false, NULL),
    ('drug_exposure', 'drug_exposure_end_date', 'date', false, NULL),
    ('drug_exposure', 'drug_exposure_end_datetime', 'timestamp_ntz', false, NULL),
    ('drug_exposure', 'verbatim_end_date', 'date', false, NULL),
    ('drug_exposure', 'drug_type_concept_id', 'bigint', false, NULL),
    ('drug_exposure', 'stop_reason', 'string', false, 20),
    ('drug_exposure', 'refills', 'int', false, NULL),
    ('drug_exposure', 'quantity', 'decimal(28,10)', false, NULL),
    ('drug_exposure', 'days_supply', 'int', false, NULL),
    ('drug_exposure', 'sig', 'string', false, NULL),
    ('drug_exposure', 'route_concept_id', 'bigint', false, NULL),
    ('drug_exposure', 'lot_number', 'string', false, 50),
    ('drug_exposure', 'provider_id', 'bigint', false, NULL),
    ('drug_exposure', 'visit_occurrence_id', 'bigint', false, NULL),
    ('drug_exposure', 'visit_detail_id', 'bigint', false, NULL),
    ('drug_exposure', 'drug_source_value', 'string', false, 50),
    ('drug_exposure', 'drug_source_concept_id', 'bigint', false, NULL),
    ('drug_exposure', 'route_source_value', 'string', false, 50),
    ('drug_exposure', 'dose_unit_source_value', 'string', false, 50)
),
records AS (
    SELECT file_id, table_name, line_no,
        CASE WHEN regexp_full_match(line, '("([^"]|"")*"|[^,"]*)(,("([^"]|"")*"|[^,"]*))*') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-3], '""', '"') ELSE field[:-2] END, '')
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),')
        ] END AS fields
    FROM delivery_line
),
texts AS (
    SELECT data.file_id, data.line_no, declared.*,
        coalesce(len(data.fields) = len(header.fields), false) AS well_formed,
        data.fields[list_position(header.fields, column_name)] AS text,
        CASE WHEN type LIKE 'decimal%' THEN 10 ELSE 0 END AS scale
    FROM records AS data
    JOIN declared USING (table_name)
    LEFT JOIN records AS header ON header.file_id = data.file_id AND header.line_no = 1
    WHERE data.line_no > 1
),
digits AS (
    SELECT *,
        CASE WHEN regexp_full_match(text, '-?0*[0-9]{1,20}(\.[0-9]+)?') THEN try_cast(
            ltrim(split_part(text, '.', 1), '-') || rpad(split_part(text, '.', 2), scale, '0') AS HUGEINT
        ) END AS kept,
        rtrim(split_part(text, '.', 2)[scale + 1:], '0') AS cut
    FROM texts
),
numbers AS (
    SELECT *,
        CASE WHEN text[1] = '-' THEN -1 ELSE 1 END
            * (kept + (cut > '5' OR cut = '5' AND kept % 2 = 1)::INTEGER) AS number
    FROM digits
)
SELECT file_id, table_name, line_no, column_name, text, number,
    CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN text IS NULL THEN CASE WHEN required THEN 'required' END
        WHEN type = 'string' THEN CASE WHEN length(text) > max_length THEN 'length' END
        WHEN CASE type
            WHEN 'bigint' THEN try_cast(number AS BIGINT) IS NOT NULL
            WHEN 'int' THEN try_cast(number AS INTEGER) IS NOT NULL
            WHEN 'decimal(28,10)' THEN length(abs(number)::VARCHAR) <= 28
            WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
                AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
            ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL
        END IS NOT true THEN 'type'
    END AS rule
FROM numbers
