"""Reference SQL (DuckDB dialect) for the author-resolution and download queries.

The search here is the plain definition: every typed author against every
catalogue book, checked term by term.  It is only meant for small test
tables; ``catalog_queries`` computes the same rows through a gram index.
"""

from __future__ import annotations

from lexiscope.functions import patterns as P
from lexiscope.plans.corpus_sql import STOPS

_PAIRS = rf"""
req AS (
  SELECT request_id, session_id, submitted_at,
         coalesce(regexp_extract_all(line, '{P.NON_SPACE_RUN}'), []) AS toks
  FROM author_requests
),
pairs AS (
  SELECT request_id, 0 AS slot, toks[1] AS first, substring(toks[2], 1, length(toks[2]) - 1) AS last
  FROM req WHERE len(toks) = 4
  UNION ALL
  SELECT request_id, 1, toks[3], toks[4] FROM req WHERE len(toks) = 4
)"""

_BOOKS = """
books AS (
  SELECT DISTINCT ON (book_id) book_id, title, download_count, authors, formats,
         list_filter(list_concat([lower(title)], list_transform(coalesce(authors, []), lambda a: lower(a.name))),
                     lambda f: f IS NOT NULL) AS fields
  FROM catalog
)"""

_MATCHES = (
    _PAIRS
    + ","
    + _BOOKS
    + """,
queries AS (
  SELECT DISTINCT 1 AS tier, first, last, ['complete', 'works', lower(first), lower(last)] AS terms FROM pairs
  UNION ALL
  SELECT DISTINCT 2, first, last, [lower(first), lower(last)] FROM pairs
),
matches AS (
  SELECT q.tier, q.first, q.last, b.book_id, b.title, b.download_count, b.authors, b.formats
  FROM queries q, books b
  WHERE list_bool_and(list_transform(q.terms, lambda t: list_bool_or(list_transform(b.fields, lambda f: contains(f, t)))))
),
hits AS (
  SELECT p.request_id, p.slot, m.* FROM pairs p JOIN matches m USING (first, last)
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, slot, tier
                                 ORDER BY download_count DESC NULLS LAST, book_id) AS rn
    FROM hits
  ) WHERE rn = 1
),
checked AS (
  SELECT top.*,
         coalesce(len(nt) >= 2
                  AND lower(substring(nt[1], 1, length(nt[1]) - 1)) = last
                  AND lower(nt[2]) = first, false) AS valid
  FROM (SELECT *, regexp_extract_all(authors[1].name, '"""
    + P.NON_SPACE_RUN
    + """') AS nt FROM top) top
),
resolved AS (
  SELECT p.request_id, p.slot, p.first, p.last,
         CASE WHEN c1.book_id IS NOT NULL THEN 'complete'
              WHEN c2.book_id IS NOT NULL THEN 'partial' ELSE 'not_found' END AS status,
         coalesce(c1.book_id, c2.book_id) AS book_id,
         CASE WHEN c1.book_id IS NOT NULL THEN c1.title ELSE c2.title END AS title
  FROM pairs p
  LEFT JOIN checked c1 ON c1.request_id = p.request_id AND c1.slot = p.slot AND c1.tier = 1 AND c1.valid
  LEFT JOIN checked c2 ON c2.request_id = p.request_id AND c2.slot = p.slot AND c2.tier = 2 AND c2.valid
),
uris AS (
  SELECT r.request_id, r.slot, r.book_id, b.formats['text/plain'] AS uri
  FROM resolved r JOIN books b USING (book_id) WHERE r.status <> 'not_found'
),
downloads AS (
  SELECT DISTINCT fetch_id, uri, fetched_at, body FROM book_texts
  WHERE http_status = 200 AND body IS NOT NULL AND starts_with(lower(content_type), 'text/plain')
),
chosen AS (
  SELECT uri, fetch_id, fetched_at, length(body)::BIGINT AS n_chars, body AS text FROM (
    SELECT *, row_number() OVER (PARTITION BY uri ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM downloads
  ) WHERE rn = 1
),
attached AS (
  SELECT u.request_id, u.slot, u.uri, c.fetch_id, c.text FROM uris u JOIN chosen c USING (uri)
),
accepted AS (
  SELECT request_id FROM attached GROUP BY request_id HAVING count(DISTINCT slot) = 2
)"""
)

PARSE_AUTHOR_PAIRS_SQL = "WITH " + _PAIRS + "\nSELECT request_id::BIGINT AS request_id, slot::INTEGER AS slot, first, last FROM pairs"

SEARCH_COMPLETE_WORKS_SQL = (
    "WITH " + _MATCHES + "\nSELECT request_id, slot::INTEGER AS slot, book_id, title, download_count FROM hits WHERE tier = 1"
)
SEARCH_ANY_WORKS_SQL = (
    "WITH " + _MATCHES + "\nSELECT request_id, slot::INTEGER AS slot, book_id, title, download_count FROM hits WHERE tier = 2"
)
TOP_HIT_SQL = (
    "WITH " + _MATCHES
    + "\nSELECT request_id, slot::INTEGER AS slot, tier::INTEGER AS tier, book_id, title, download_count FROM top"
)
VALIDATE_AUTHOR_SQL = (
    "WITH " + _MATCHES
    + "\nSELECT request_id, slot::INTEGER AS slot, tier::INTEGER AS tier, book_id, valid FROM checked"
)
RESOLVE_BOOKS_SQL = (
    "WITH " + _MATCHES
    + "\nSELECT request_id, slot::INTEGER AS slot, first, last, status, book_id, title FROM resolved"
)
PLAIN_TEXT_URI_SQL = "WITH " + _MATCHES + "\nSELECT request_id, slot::INTEGER AS slot, book_id, uri FROM uris"
ATTACH_TEXT_SQL = (
    "WITH " + _MATCHES + "\nSELECT request_id, slot::INTEGER AS slot, uri, fetch_id, text FROM attached"
)
COMPLETE_PAIRS_SQL = "WITH " + _MATCHES + "\nSELECT request_id FROM accepted"
REQUEST_REJECTIONS_SQL = (
    "WITH " + _MATCHES
    + """
SELECT q.request_id,
       CASE WHEN len(q.toks) = 0 THEN 'no_input'
            WHEN len(q.toks) <> 4 THEN 'token_count'
            WHEN EXISTS (SELECT 1 FROM resolved r WHERE r.request_id = q.request_id AND r.status = 'not_found')
              THEN 'not_found'
            ELSE 'no_text' END AS reason,
       len(q.toks)::INTEGER AS n_tokens
FROM req q WHERE q.request_id NOT IN (SELECT request_id FROM accepted)"""
)
FIRST_COMPLETE_REQUEST_SQL = (
    "WITH " + _MATCHES
    + """,
ordered AS (
  SELECT request_id, session_id, submitted_at,
         row_number() OVER (PARTITION BY session_id ORDER BY submitted_at, request_id) AS attempt
  FROM author_requests
)
SELECT session_id, arg_min(request_id, attempt) AS request_id,
       arg_min(submitted_at, attempt)::TIMESTAMP AS submitted_at, min(attempt)::BIGINT AS attempts
FROM ordered WHERE request_id IN (SELECT request_id FROM accepted)
GROUP BY session_id"""
)
RESOLUTION_SUMMARY_SQL = (
    "WITH " + _MATCHES
    + """
SELECT slot::INTEGER AS slot, status, count(*)::BIGINT AS authors, count(DISTINCT book_id)::BIGINT AS distinct_books
FROM resolved GROUP BY slot, status"""
)

LATEST_TEXT_PER_URI_SQL = (
    "WITH " + _MATCHES
    + "\nSELECT uri, fetch_id, fetched_at::TIMESTAMP AS fetched_at, n_chars, text FROM chosen"
)

TEXT_TO_LINES_SQL = (
    "WITH " + _MATCHES
    + r""",
t AS (SELECT uri, regexp_replace(text, '^\x{FEFF}', '') AS whole FROM chosen),
s AS (
  SELECT uri, regexp_split_to_array(regexp_replace(whole, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
  FROM t WHERE whole <> ''
)
SELECT uri, unnest(range(1, len(lines) + 1))::BIGINT AS line_no, unnest(lines) AS line FROM s"""
)

_RESULT_TYPE = (
    '{"count": "BIGINT", "results": [{"id": "BIGINT", "title": "VARCHAR", '
    '"authors": [{"name": "VARCHAR", "birth_year": "INTEGER", "death_year": "INTEGER"}], '
    '"languages": ["VARCHAR"], "formats": "MAP(VARCHAR, VARCHAR)", "download_count": "BIGINT"}]}'
)

_PARSED = f"""
usable AS (
  SELECT response_id, request_id, slot, tier, fetched_at, from_json(payload, '{_RESULT_TYPE}') AS doc
  FROM search_responses
  WHERE http_status = 200 AND payload IS NOT NULL AND json_valid(payload)
    AND json_type(payload) = 'OBJECT' AND json_type(payload, '$.results') = 'ARRAY'
),
parsed AS (
  SELECT response_id, fetched_at, doc.count AS total_hits,
         unnest(range(len(doc.results))) AS position, unnest(doc.results) AS r
  FROM usable
)"""

PARSE_CATALOG_SQL = (
    "WITH " + _PARSED
    + """
SELECT response_id, position::INTEGER AS position, r.id AS book_id, r.title AS title, r.authors AS authors,
       r.languages AS languages, r.formats AS formats, r.download_count AS download_count, total_hits
FROM parsed"""
)

UPSERT_CATALOG_MIRROR_SQL = (
    "WITH " + _PARSED
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY r.id ORDER BY fetched_at DESC, response_id DESC, position) AS rn
  FROM parsed WHERE r.id IS NOT NULL
)
SELECT r.id AS book_id, r.title AS title, r.authors AS authors, r.languages AS languages, r.formats AS formats,
       r.download_count AS download_count, fetched_at::TIMESTAMP AS last_seen_at
FROM ranked WHERE rn = 1"""
)

RESOLVE_STORED_RESPONSES_SQL = (
    "WITH " + _PAIRS + "," + _PARSED
    + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, slot, tier ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM usable
  ) WHERE rn = 1
),
checked AS (
  SELECT l.request_id, l.slot, l.tier, l.doc.results[1] AS hit, p.first, p.last,
         regexp_extract_all(l.doc.results[1].authors[1].name, '"""
    + P.NON_SPACE_RUN
    + """') AS nt
  FROM latest l JOIN pairs p ON p.request_id = l.request_id AND p.slot = l.slot
),
ok AS (
  SELECT request_id, slot, tier, hit.id AS book_id, hit.title AS title, hit.formats['text/plain'] AS uri
  FROM checked
  WHERE coalesce(len(nt) >= 2 AND lower(substring(nt[1], 1, length(nt[1]) - 1)) = last
                 AND lower(nt[2]) = first, false)
)
SELECT p.request_id, p.slot::INTEGER AS slot,
       CASE WHEN o1.tier IS NOT NULL THEN 'complete' WHEN o2.tier IS NOT NULL THEN 'partial'
            ELSE 'not_found' END AS status,
       CASE WHEN o1.tier IS NOT NULL THEN o1.book_id ELSE o2.book_id END AS book_id,
       CASE WHEN o1.tier IS NOT NULL THEN o1.title ELSE o2.title END AS title,
       CASE WHEN o1.tier IS NOT NULL THEN o1.uri ELSE o2.uri END AS uri
FROM pairs p
LEFT JOIN ok o1 ON o1.request_id = p.request_id AND o1.slot = p.slot AND o1.tier = 1
LEFT JOIN ok o2 ON o2.request_id = p.request_id AND o2.slot = p.slot AND o2.tier = 2"""
)



def _profile_of_lines(key: str) -> str:
    """CTEs turning ``src_lines(<key>, line)`` into ``prof``: one profile per key."""
    return (
        r"""
ch AS (SELECT """ + key + r""", unnest(regexp_split_to_array(lower(line), '[ \r\n\x{2014}]')) AS chunk FROM src_lines),
tk AS (
  SELECT """ + key + """, list_filter(regexp_extract_all(chunk, '""" + P.FRAGMENT + """'),
         lambda f: NOT list_contains(""" + STOPS + """, f))[-1] AS word FROM ch
),
cn AS (SELECT """ + key + """, word, count(*)::BIGINT AS count FROM tk WHERE word IS NOT NULL GROUP BY ALL),
ms AS (
  SELECT """ + key + """,
         sum(count)::BIGINT AS total_words, count(*)::BIGINT AS vocabulary_size,
         sum((length(word) + 1) * count)::BIGINT AS total_letters,
         sum(CASE WHEN length(word) + 1 > 7 THEN count ELSE 0 END)::BIGINT AS complex_words,
         sum(CASE WHEN length(word) + 1 <= 7 THEN count ELSE 0 END)::BIGINT AS small_words,
         sum(CASE WHEN length(word) + 1 > 7 AND length(word) + 1 <= 14 THEN count ELSE 0 END)::BIGINT AS medium_words,
         sum(CASE WHEN length(word) + 1 > 14 THEN count ELSE 0 END)::BIGINT AS large_words
  FROM cn GROUP BY """ + key + """
),
prof AS (
  SELECT *, 0.4::DOUBLE * (total_words::DOUBLE / vocabulary_size + (complex_words::DOUBLE / total_words) * 100.0) AS fog_index,
         0.058::DOUBLE * ((total_letters::DOUBLE / total_words) * 100.0)
           - 0.296::DOUBLE * ((total_words::DOUBLE / vocabulary_size) * 100.0) - 16.0 AS coleman_liau,
         sqrt(complex_words::DOUBLE * (30.0 / vocabulary_size)) + 3.0 AS smog_grade
  FROM ms
)"""
    )


_PROFILE_COLS = (
    "total_words, vocabulary_size, total_letters, complex_words, small_words, medium_words, large_words, "
    "fog_index, coleman_liau, smog_grade"
)

_TEXT_LINES = r"""
tl AS (SELECT {key}, regexp_replace({text}, '^\x{{FEFF}}', '') AS whole FROM {src}),
src_lines AS (
  SELECT {key}, unnest(regexp_split_to_array(regexp_replace(whole, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')) AS line
  FROM tl WHERE whole <> ''
)"""

DOWNLOAD_PROFILE_SQL = (
    "WITH " + _MATCHES + "," + _TEXT_LINES.format(key="uri", text="text", src="chosen") + ","
    + _profile_of_lines("uri") + f"\nSELECT uri, {_PROFILE_COLS} FROM prof"
)

# Both authors of accepted requests, their chosen texts, and per-text counts
# (``cn``), measures (``ms``) and profiles (``prof``) keyed by fetch_id.
_COMPARED = (
    "WITH " + _MATCHES + ",\nacc_att AS (SELECT * FROM attached WHERE request_id IN (SELECT request_id FROM accepted)),"
    + "\nacc_texts AS (SELECT DISTINCT fetch_id, text FROM acc_att),"
    + _TEXT_LINES.format(key="fetch_id", text="text", src="acc_texts") + "," + _profile_of_lines("fetch_id")
    + """,
rk AS (
  SELECT fetch_id, word, count,
         (row_number() OVER (PARTITION BY fetch_id ORDER BY count DESC, word))::INTEGER AS rank
  FROM cn
)"""
)

DOWNLOAD_TOP_WORDS_SQL = (
    "WITH " + _MATCHES + "," + _TEXT_LINES.format(key="uri", text="text", src="chosen") + ","
    + _profile_of_lines("uri")
    + """
SELECT uri, word, count, rank FROM (
  SELECT uri, word, count,
         (row_number() OVER (PARTITION BY uri ORDER BY count DESC, word))::INTEGER AS rank
  FROM cn
) WHERE rank <= 20"""
)

COMPARE_AUTHORS_SQL = _COMPARED + f"""
SELECT r.request_id, r.slot::INTEGER AS slot, r.first, r.last, r.status, r.book_id, r.title, a.uri, {_PROFILE_COLS}
FROM resolved r
JOIN acc_att a ON a.request_id = r.request_id AND a.slot = r.slot
JOIN prof p ON p.fetch_id = a.fetch_id"""

COMPARE_TOP_WORDS_SQL = _COMPARED + """
SELECT a.request_id, a.slot::INTEGER AS slot, rk.word, rk.count, rk.rank
FROM acc_att a JOIN rk ON rk.fetch_id = a.fetch_id WHERE rk.rank <= 20"""

COMPARE_WORD_CLOUD_WEIGHTS_SQL = _COMPARED + """
SELECT a.request_id, a.slot::INTEGER AS slot, w.word, w.count, w.rank, w.weight
FROM acc_att a JOIN (
  SELECT *, count::DOUBLE / max(count) OVER (PARTITION BY fetch_id) AS weight FROM rk WHERE rank <= 200
) w ON w.fetch_id = a.fetch_id"""

COMPARE_TOP_WORDS_BY_CLASS_SQL = _COMPARED + """,
classed AS (
  SELECT *, CASE WHEN length(word) + 1 <= 7 THEN 'small'
                 WHEN length(word) + 1 <= 14 THEN 'medium' ELSE 'large' END AS length_class
  FROM cn
),
crk AS (
  SELECT fetch_id, length_class, word, count,
         (row_number() OVER (PARTITION BY fetch_id, length_class ORDER BY count DESC, word))::INTEGER AS rank
  FROM classed
)
SELECT a.request_id, a.slot::INTEGER AS slot, c.length_class, c.word, c.count, c.rank
FROM acc_att a JOIN crk c ON c.fetch_id = a.fetch_id WHERE c.rank <= 20"""

COMPARE_LENGTH_SHARES_SQL = _COMPARED + """,
sh AS (
  SELECT fetch_id, 'small' AS length_class, small_words AS tokens, small_words::DOUBLE / total_words AS share FROM ms
  UNION ALL SELECT fetch_id, 'medium', medium_words, medium_words::DOUBLE / total_words FROM ms
  UNION ALL SELECT fetch_id, 'large', large_words, large_words::DOUBLE / total_words FROM ms
)
SELECT a.request_id, a.slot::INTEGER AS slot, sh.length_class, sh.tokens, sh.share
FROM acc_att a JOIN sh ON sh.fetch_id = a.fetch_id"""

READ_CORPUS_SQL = "SELECT uri, line FROM (" + TEXT_TO_LINES_SQL + ")"


# Name of each query computed here -> its reference SQL.
REFERENCE_SQL = {
    "parse_author_pairs": PARSE_AUTHOR_PAIRS_SQL,
    "search_complete_works": SEARCH_COMPLETE_WORKS_SQL,
    "search_any_works": SEARCH_ANY_WORKS_SQL,
    "top_hit": TOP_HIT_SQL,
    "validate_author": VALIDATE_AUTHOR_SQL,
    "resolve_books": RESOLVE_BOOKS_SQL,
    "plain_text_uri": PLAIN_TEXT_URI_SQL,
    "attach_text": ATTACH_TEXT_SQL,
    "complete_pairs": COMPLETE_PAIRS_SQL,
    "request_rejections": REQUEST_REJECTIONS_SQL,
    "first_complete_request": FIRST_COMPLETE_REQUEST_SQL,
    "resolution_summary": RESOLUTION_SUMMARY_SQL,
    "latest_text_per_uri": LATEST_TEXT_PER_URI_SQL,
    "text_to_lines": TEXT_TO_LINES_SQL,
    "parse_catalog": PARSE_CATALOG_SQL,
    "upsert_catalog_mirror": UPSERT_CATALOG_MIRROR_SQL,
    "resolve_stored_responses": RESOLVE_STORED_RESPONSES_SQL,
    "download_profile": DOWNLOAD_PROFILE_SQL,
    "download_top_words": DOWNLOAD_TOP_WORDS_SQL,
    "compare_authors": COMPARE_AUTHORS_SQL,
    "compare_top_words": COMPARE_TOP_WORDS_SQL,
    "compare_top_words_by_class": COMPARE_TOP_WORDS_BY_CLASS_SQL,
    "compare_length_shares": COMPARE_LENGTH_SHARES_SQL,
    "compare_word_cloud_weights": COMPARE_WORD_CLOUD_WEIGHTS_SQL,
}
