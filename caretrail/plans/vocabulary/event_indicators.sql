-- The code and the type of every event as indicator names. Types need no place on the allow-list.
SELECT person_id, day, domain || '_' || kind || '_' || concept_id AS feature, concept_id,
    kind = 'type' OR feature IN (SELECT feature FROM $listed_features WHERE file_name = 'allow_list.txt')
        AS allowed
FROM $clinical_events UNPIVOT (concept_id FOR kind IN (code AS concept, type))
