"""Straightforward DuckDB SQL versions of selected named queries, used as references in tests."""

from string import ascii_lowercase, ascii_uppercase

# Use translate() because DuckDB's lower() also lowercases non-ASCII letters.
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

DEDUPLICATED_LINES = rf"""
WITH pieces AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
        string_split({_LOWERCASE_TEXT_SQL}, chr(10)) AS lowered
    FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM pieces
), owners AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 20
    GROUP BY key
    HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner <> doc_id) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number)
        FILTER (coalesce(owner, doc_id) = doc_id), '')) AS kept_sha256
FROM lines LEFT JOIN owners USING (key)
GROUP BY doc_id
"""

_TERMS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH worded AS MATERIALIZED (
    SELECT doc_id, {_TERMS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, unnest([array_to_string(words[i:i + 9], ' ')
        FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM (SELECT item_id, {_TERMS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS start,
        unnest([array_to_string(words[i:i + size - 1], ' ')
            FOR i IN generate_series(1, len(words))]) AS phrase
    FROM worded, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM places JOIN windows USING (phrase)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

HARD_NEGATIVE_TRIPLES = """
WITH usable AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
        [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS MATERIALIZED (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS same_label,
        list_inner_product(anchor.vector, other.vector)::BIGINT AS score
    FROM usable anchor JOIN usable other ON anchor.vec_id != other.vec_id
    WHERE anchor.vec_id % 100 = 0
), positives AS (
    SELECT * FROM scored WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest([words[i:i + k] FOR i IN generate_series(1, len(words) - k)]) AS words
        FROM pieces, range(3) widths(k)
    )
    GROUP BY ALL
), cuts AS MATERIALIZED (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts WHERE f >= 10
), scored AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
), longer AS (
    SELECT lang, words[k:k + 1] AS words, max(a) AS most FROM cuts WHERE len(cuts.words) = 3
    GROUP BY 1, 2
), totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY ALL
), surviving AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored LEFT JOIN longer USING (lang, words) JOIN totals USING (lang)
    WHERE 100 * coalesce(most, 0) < 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM surviving
QUALIFY rank <= 2000
"""
