-- Visits and events together. The code of a visit is its id.
SELECT domain, person_id, day, code FROM $clinical_events
UNION ALL SELECT 'visit', person_id, visit_start_date, visit_occurrence_id FROM visit_occurrence
