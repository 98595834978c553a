WITH named (dictionary, code, found) AS (
    SELECT 'house', concept_id, true FROM concept
    UNION SELECT 'outside', concept_id, true FROM $vocabulary_merge WHERE concept_name IS NOT NULL
),
pairs AS (
    SELECT domain, unnest(['house', 'outside']) AS dictionary
    FROM unnest(['condition', 'procedure', 'drug', 'observation']) AS domains (domain)
)
SELECT domain, dictionary,
    count(DISTINCT code) AS codes,
    count(DISTINCT code) FILTER (found IS NULL) AS unmatched_codes,
    unmatched_codes / nullif(codes, 0) AS unmatched_share,
    count(code) FILTER (found IS NULL) AS unmatched_rows
FROM pairs
LEFT JOIN $clinical_events USING (domain)
LEFT JOIN named USING (dictionary, code)
GROUP BY domain, dictionary
