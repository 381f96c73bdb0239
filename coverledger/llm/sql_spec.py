"""Brute-force DuckDB reference queries that the tests compare with the corpus reports.

A query named after a report returns all of that report's columns. The others return only the
columns that don't depend on the algorithm.
"""

_WHITESPACE_TOKENS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_TOKENS = (
    r"regexp_extract_all(coalesce({}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

# Requires ids(id) and links(a, b), with each edge listed in both directions.
_COMPONENT_CTES = """
reach(id, other) AS (
    SELECT id, id FROM ids
    UNION SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other),
groups AS (
    SELECT id, min(other) AS component_id,
           (SELECT count(*) FROM links WHERE links.a = reach.id) AS n_links
    FROM reach GROUP BY id)"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE ids AS (SELECT vec_id AS id FROM embeddings),
usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.vec_id <> y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.9),
{_COMPONENT_CTES}
SELECT id AS vec_id, n_links, component_id, id = component_id AS kept FROM groups
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE words AS (
    SELECT doc_id AS id, {_WHITESPACE_TOKENS.format(_LOWER_ASCII.format("text"))} AS w FROM documents),
shingles AS (
    SELECT DISTINCT id, unnest(
        [array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
ids AS (SELECT id, count(shingle) AS size FROM words LEFT JOIN shingles USING (id) GROUP BY id),
common AS (
    SELECT x.id AS a, y.id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.id <> y.id GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN ids x ON x.id = a JOIN ids y ON y.id = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)),
{_COMPONENT_CTES}
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM groups JOIN ids USING (id)
"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
           {_LOWER_ASCII.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

DEDUPLICATED_LINES = """
WITH split AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')),
lines AS (SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM split),
ahead AS (
    SELECT doc_id, list(content) OVER three AS contents, list(number) OVER three AS numbers
    FROM lines WHERE content <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
later AS (
    SELECT doc_id, numbers[1] AS opening, numbers[n] AS closing
    FROM (SELECT *, generate_subscripts(contents, 1) AS n FROM ahead)
    WHERE n = 3 OR length(array_to_string(contents[1 : n], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY contents[1 : n] ORDER BY doc_id, numbers[1]) > 1),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(opening, closing + 1)) AS number, true AS hit FROM later),
bridged AS (
    SELECT *, nullif(last_value(verdict IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number)
        AND last_value(verdict IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY number DESC),
        false) AS gone
    FROM (SELECT *, CASE WHEN content <> '' THEN hit IS NOT NULL END AS verdict
          FROM lines LEFT JOIN removed USING (doc_id, number))),
marked AS (
    SELECT *, lag(gone) OVER (PARTITION BY doc_id ORDER BY number) AS previous_gone FROM bridged),
rebuilt AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL) AS rest,
           count(*) AS n_lines, count(gone) AS n_removed,
           count(gone) FILTER (previous_gone IS NULL) AS n_runs
    FROM marked GROUP BY doc_id)
SELECT doc_id, coalesce(rest, left(text, 0)) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed, coalesce(n_runs, 0) AS n_runs
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_TOKENS.format(_LOWER_ASCII.format("text"))} AS w FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_TOKENS.format(_LOWER_ASCII.format("text"))} AS w FROM benchmark),
windows AS (
    SELECT item_id::VARCHAR AS item, least(len(w), 10) AS width, unnest(
        [array_to_string(w[i : i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
    FROM items WHERE len(w) > 0),
phrases AS (
    SELECT doc_id, unnest(range(1, len(w) - width + 2)) AS opening, unnest(
        [array_to_string(w[i : i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]
    ) AS phrase
    FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS spelt
    FROM (SELECT doc_id, item, unnest(range(opening, opening + width)) AS place
          FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(spelt, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

DOCUMENT_AND_SOURCE_SIZES = f"""
SELECT doc_id, size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM (SELECT doc_id, source, len({_WHITESPACE_TOKENS.format("text")}) AS size FROM documents)
"""
