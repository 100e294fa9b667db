"""DuckDB reference queries for the text job outputs that SQL can express, run on views named after the input tables."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_NORMALIZED_WORDS = rf"""regexp_extract_all({_ASCII_LOWER.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

_LINES = """(
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents))"""

DEDUPLICATED_LINES = rf"""
    WITH keyed AS (
        SELECT *, regexp_replace({_ASCII_LOWER.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
        FROM {_LINES}),
    common AS (
        SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40
        GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
    judged AS (SELECT *, coalesce(doc_id != last_doc, false) AS dropped FROM keyed LEFT JOIN common USING (key))
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""

BENCHMARK_HITS = f"""
    WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
    windows AS (
        SELECT item_id, unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS run
        FROM items),
    sized AS (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size FROM docs),
    runs AS (
        SELECT doc_id, size, unnest(range(len(words) - size + 1)) AS start,
               unnest(list_transform(range(len(words) - size + 1), lambda i: words[i + 1:i + size])) AS run
        FROM sized),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
        FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM runs JOIN windows USING (run))
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
           sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""

LONGEST_URL_RULES = f"""
    WITH split AS (
        SELECT page_id, {_ASCII_LOWER.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
               coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
        FROM pages),
    rules(domain, prefix) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'), ('net', '/es/'), ('net', '/fr/'))
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM split LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY page_id, host, path"""

WORD_COUNTS = rf"""
    WITH docs AS (SELECT *, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    runs AS (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
               unnest(list_transform(range(len(words) - 4), lambda i: words[i + 1:i + 5])) AS run
        FROM docs),
    repeated AS (
        SELECT doc_id, unnest(range(start, start + 5)) AS place
        FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1)),
    covered AS (SELECT doc_id, count(DISTINCT place) AS places FROM repeated GROUP BY doc_id),
    doubled AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS extra FROM {_LINES}
        WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           coalesce(extra, 0) AS n_dup_lines, coalesce(places, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (doc_id) LEFT JOIN doubled USING (doc_id)"""
