SELECT row_number() OVER (ORDER BY span_days DESC, person_id)::INTEGER AS position, *
FROM $care_spans
QUALIFY position <= 20
