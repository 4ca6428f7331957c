"""Equivalent DuckDB queries for the text pipelines that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def _words(pattern: str) -> str:
    return f"regexp_extract_all({_lower("coalesce(text, '')")}, '{pattern}')"


_SPACED_WORDS = _words(r"[^\x20\x09-\x0D]+")
_PLAIN_WORDS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_SPACED_WORDS} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS shingle, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
),
shingles AS (SELECT DISTINCT doc_id, shingle FROM runs WHERE width = 4 OR place = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reach JOIN links ON other = src
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVE_ROUND_TRIP_SQL = """
WITH payloads AS (SELECT page_id, url, coalesce(html, '') AS payload FROM pages),
referred AS (
    SELECT *, CASE WHEN strlen(payload) >= 100
        THEN nullif(min(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to,
    coalesce(url, '') AS url
FROM referred
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words FROM benchmark),
starts AS (
    SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS place
    FROM items WHERE len(words) > 0
),
windows AS (SELECT item_id, words[place:place + 9] AS phrase FROM starts),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM words
),
phrases AS (
    SELECT doc_id, place, run[1:width] AS phrase
    FROM runs, (SELECT DISTINCT len(phrase) AS width FROM windows)
),
covered AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(phrase))) AS hit
    FROM phrases JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM covered GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

URL_VERDICTS_SQL = f"""
WITH rules(domain, prefix, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
parts AS (
    SELECT page_id, {_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

LANGUAGE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array({_lower("text")}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
places AS (
    SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM split
),
ones AS (SELECT lang, x, count(*) AS f FROM places GROUP BY ALL),
twos AS (SELECT lang, x, y, count(*) AS f FROM places WHERE y NOTNULL GROUP BY ALL HAVING f >= 10),
threes AS (
    SELECT lang, x, y, z, count(*) AS f FROM places WHERE z NOTNULL GROUP BY ALL HAVING f >= 10
),
held AS (SELECT lang, x, y, f FROM threes UNION ALL SELECT lang, y, z, f FROM threes),
cuts AS (
    SELECT p.lang, p.x || ' ' || p.y AS phrase, p.f AS a, 1 AS k, l.f AS l, r.f AS r
    FROM twos p
    JOIN ones l ON l.lang = p.lang AND l.x = p.x
    JOIN ones r ON r.lang = p.lang AND r.x = p.y
    ANTI JOIN held h ON h.lang = p.lang AND h.x = p.x AND h.y = p.y AND 100 * h.f >= 50 * p.f
    UNION ALL
    SELECT p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, 1, l.f, r.f
    FROM threes p
    JOIN ones l ON l.lang = p.lang AND l.x = p.x
    JOIN twos r ON r.lang = p.lang AND r.x = p.y AND r.y = p.z
    UNION ALL
    SELECT p.lang, concat_ws(' ', p.x, p.y, p.z), p.f, 2, l.f, r.f
    FROM threes p
    JOIN twos l ON l.lang = p.lang AND l.x = p.x AND l.y = p.y
    JOIN ones r ON r.lang = p.lang AND r.x = p.z
),
weakest AS (
    SELECT *, (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
