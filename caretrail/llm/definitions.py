"""Brute-force DuckDB SQL reference queries that define the expected output of two corpus jobs on the same tables."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_SHINGLES_SQL = """
    list_distinct(list_transform(
        list_zip(words, words[2:], words[3:], words[4:], words[5:])[1 : greatest(len(words) - width + 1, 1)],
        lambda run: array_to_string([run[1], run[2], run[3], run[4], run[5]][1 : width], ' ')))"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words, 5 AS width FROM documents),
sets AS MATERIALIZED (SELECT doc_id, {_SHINGLES_SQL} AS shingles FROM texts),
held AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reachable.doc_id, links.other FROM reachable JOIN links ON links.doc_id = reachable.other),
components AS (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN components USING (doc_id)
"""

_WORDS_SQL = f"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^[:space:][:punct:]]+')"

BENCHMARK_CONTAMINATION_SQL = f"""
WITH
items AS (
    SELECT min(item_id) AS item_id, {_WORDS_SQL} AS words, least(len(words), 5) AS width
    FROM benchmark GROUP BY text),
item_sets AS (SELECT item_id, {_SHINGLES_SQL} AS shingles FROM items),
wanted AS (SELECT item_id, len(shingles) AS size, unnest(shingles) AS shingle FROM item_sets),
texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words, unnest((SELECT list(DISTINCT width) FROM items)) AS width
    FROM documents),
held AS (SELECT DISTINCT doc_id, unnest({_SHINGLES_SQL}) AS shingle FROM texts),
matches AS (
    SELECT doc_id, item_id, count(*) / size AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY doc_id, item_id, size
    HAVING 100 * count(*) >= 75 * size)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       first(item_id ORDER BY containment DESC, item_id) AS item_id, coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
