-- The code indicators that each side file mentions.
SELECT DISTINCT file_name,
    unnest(regexp_extract_all(line, '(condition|procedure|drug|observation)_concept_[0-9]+')) AS feature
FROM side_file
