"""DuckDB versions of the corpus reports that can be expressed in SQL. They compare text directly rather than by hash."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_BLANKS = r"\x20\x09-\x0D"
_PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_NOT_LETTERS = r"\x00-\x40\x5B-\x60\x7B-\x7F"

EXACT_DUPLICATES = f"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n,
        sha256(regexp_replace(coalesce(text, ''), '[{_BLANKS}]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM texts
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
    words AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^{_BLANKS}]+') AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(w[i : i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))])
            AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY 1, 2),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM words UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""

REPEATED_PASSAGES = f"""
WITH
    lists AS (SELECT doc_id, regexp_extract_all(text, '[^{_BLANKS}]+') AS w FROM documents),
    words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place, len(w) AS n FROM lists),
    windows AS (
        SELECT *, CASE WHEN place + 49 <= n THEN string_agg(word, ' ') OVER ahead END AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
    judged AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows),
    covered AS (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY 1
"""

BENCHMARK_CONTAMINATION = f"""
WITH
    texts AS (SELECT doc_id, regexp_extract_all({_LOWER}, '[^{_PUNCTUATION}]+') AS w FROM documents),
    items AS (SELECT item_id, regexp_extract_all({_LOWER}, '[^{_PUNCTUATION}]+') AS w FROM benchmark),
    windows AS (
        SELECT item_id, unnest([w[i : i + 9] FOR i IN range(1, greatest(len(w) - 8, 2))]) AS phrase
        FROM items WHERE len(w) > 0),
    starts AS (
        SELECT doc_id, unnest([w[i : i + 9] FOR i IN range(1, len(w) + 1)]) AS ahead, generate_subscripts(w, 1) AS place
        FROM texts),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
        FROM starts JOIN windows ON ahead[1] = phrase[1] AND ahead[1 : len(phrase)] = phrase)
SELECT doc_id, min(len(w)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY 1
"""

SOURCE_DIVERGENCE = f"""
WITH docs AS (
    SELECT row_number() OVER () AS doc_no, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER}, '[^{_NOT_LETTERS}]+') AS terms
    FROM documents),
uses AS (SELECT doc_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS lang_n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_no) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_n::HUGEINT AS lang_n, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)),
shares AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p,
        1 + 1000000000 * (lang_n + 1) // sum(lang_n + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts),
distances AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)),
items AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS value FROM distances WHERE source <> item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""
