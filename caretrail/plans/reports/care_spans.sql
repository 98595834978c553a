-- Every person's days from first visit to last discharge.
SELECT person_id, coalesce(max(visit_end_date) - min(visit_start_date), 0)::INTEGER AS span_days
FROM $visit_spine
GROUP BY person_id
