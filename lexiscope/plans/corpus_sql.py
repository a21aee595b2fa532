"""Reference SQL (DuckDB dialect) for the queries over ``book_lines``.

Each constant states, in plain SQL over the tables registered as views under
their own names, what the matching query in ``corpus_queries`` returns.  The
tests run both and compare.  The regular expressions are the ones in
``lexiscope.functions.patterns``; RE2 reads them as Java does.
"""

from __future__ import annotations

from lexiscope.functions import patterns as P


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


STOPS = _sql_list(P.DEFAULT_STOP_WORDS)

# Distinct lines with one leading U+FEFF removed.
_LINES = r"""
lines AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '^\x{FEFF}', '') AS line
  FROM book_lines
)"""

# The fused tokeniser: chunks at space, CR, LF and em dash; per chunk the last
# fragment that is not a stop word.
_TOKENS = (
    _LINES
    + r""",
chunks AS (
  SELECT file_name, line_no,
         unnest(regexp_split_to_array(lower(line), '[ \r\n\x{2014}]')) AS chunk
  FROM lines
),
tokens AS (
  SELECT file_name, line_no,
         list_filter(regexp_extract_all(chunk, '"""
    + P.FRAGMENT
    + r"""'), lambda f: NOT list_contains("""
    + STOPS
    + r""", f))[-1] AS word
  FROM chunks
),
toks AS (SELECT file_name, line_no, word FROM tokens WHERE word IS NOT NULL),
counts AS (SELECT file_name, word, count(*)::BIGINT AS count FROM toks GROUP BY file_name, word)"""
)

_MEASURES = (
    _TOKENS
    + """,
m AS (
  SELECT file_name,
         sum(count)::BIGINT AS total_words,
         count(*)::BIGINT AS vocabulary_size,
         sum((length(word) + 1) * count)::BIGINT AS total_letters,
         sum(CASE WHEN length(word) + 1 > 7 THEN count ELSE 0 END)::BIGINT AS complex_words,
         sum(CASE WHEN length(word) + 1 <= 7 THEN count ELSE 0 END)::BIGINT AS small_words,
         sum(CASE WHEN length(word) + 1 > 7 AND length(word) + 1 <= 14 THEN count ELSE 0 END)::BIGINT
           AS medium_words,
         sum(CASE WHEN length(word) + 1 > 14 THEN count ELSE 0 END)::BIGINT AS large_words
  FROM counts GROUP BY file_name
)"""
)

_FOG = "0.4::DOUBLE * (total_words::DOUBLE / vocabulary_size + (complex_words::DOUBLE / total_words) * 100.0)"
_CL = (
    "0.058::DOUBLE * ((total_letters::DOUBLE / total_words) * 100.0)"
    " - 0.296::DOUBLE * ((total_words::DOUBLE / vocabulary_size) * 100.0) - 16.0"
)
_SMOG = "sqrt(complex_words::DOUBLE * (30.0 / vocabulary_size)) + 3.0"

TOKENIZE_SQL = "WITH " + _TOKENS + "\nSELECT file_name, line_no, word FROM toks"

WORD_COUNTS_SQL = "WITH " + _TOKENS + "\nSELECT file_name, word, count FROM counts"

SMALL_WORDS_SQL = "WITH " + _TOKENS + "\nSELECT * FROM counts WHERE length(word) + 1 <= 7"
MEDIUM_WORDS_SQL = (
    "WITH " + _TOKENS + "\nSELECT * FROM counts WHERE length(word) + 1 > 7 AND length(word) + 1 <= 14"
)
LARGE_WORDS_SQL = "WITH " + _TOKENS + "\nSELECT * FROM counts WHERE length(word) + 1 > 14"

TOTAL_WORDS_SQL = "WITH " + _MEASURES + "\nSELECT file_name, total_words FROM m"
VOCABULARY_SIZE_SQL = "WITH " + _MEASURES + "\nSELECT file_name, vocabulary_size FROM m"
TOTAL_LETTERS_SQL = (
    "WITH " + _MEASURES
    + "\nSELECT file_name, total_letters, total_letters::DOUBLE / total_words AS mean_word_length FROM m"
)
COMPLEX_WORDS_SQL = (
    "WITH " + _MEASURES
    + "\nSELECT file_name, complex_words, 100.0 * complex_words / total_words AS complex_percent FROM m"
)
LENGTH_CLASS_TOTALS_SQL = (
    "WITH " + _MEASURES + "\nSELECT file_name, small_words, medium_words, large_words FROM m"
)
LENGTH_DISTRIBUTION_SQL = (
    "WITH " + _MEASURES
    + """
SELECT file_name, 'small' AS length_class, small_words AS tokens FROM m
UNION ALL SELECT file_name, 'medium', medium_words FROM m
UNION ALL SELECT file_name, 'large', large_words FROM m"""
)
LENGTH_CLASS_SHARES_SQL = (
    "WITH " + _MEASURES
    + """
SELECT file_name, 'small' AS length_class, small_words AS tokens,
       small_words::DOUBLE / total_words AS share FROM m
UNION ALL SELECT file_name, 'medium', medium_words, medium_words::DOUBLE / total_words FROM m
UNION ALL SELECT file_name, 'large', large_words, large_words::DOUBLE / total_words FROM m"""
)
FOG_INDEX_SQL = "WITH " + _MEASURES + f"\nSELECT file_name, {_FOG} AS fog_index FROM m"
COLEMAN_LIAU_SQL = "WITH " + _MEASURES + f"\nSELECT file_name, {_CL} AS coleman_liau FROM m"
SMOG_GRADE_SQL = "WITH " + _MEASURES + f"\nSELECT file_name, {_SMOG} AS smog_grade FROM m"
CORPUS_PROFILE_SQL = (
    "WITH " + _MEASURES
    + f"""
SELECT file_name, total_words, vocabulary_size, total_letters, complex_words,
       small_words, medium_words, large_words,
       {_FOG} AS fog_index, {_CL} AS coleman_liau, {_SMOG} AS smog_grade
FROM m"""
)

RANK_WORDS_SQL = (
    "WITH " + _TOKENS
    + """
SELECT file_name, word, count,
       (row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word))::INTEGER AS rank
FROM counts"""
)
TOP_WORDS_SQL = "SELECT * FROM (" + RANK_WORDS_SQL + ") WHERE rank <= 20"
WORD_CLOUD_WEIGHTS_SQL = (
    "SELECT file_name, word, count, rank, count::DOUBLE / max(count) OVER (PARTITION BY file_name) AS weight"
    " FROM (" + RANK_WORDS_SQL + ") WHERE rank <= 200"
)
TOP_WORDS_BY_CLASS_SQL = (
    "WITH " + _TOKENS
    + """,
classed AS (
  SELECT *, CASE WHEN length(word) + 1 <= 7 THEN 'small'
                 WHEN length(word) + 1 <= 14 THEN 'medium' ELSE 'large' END AS length_class
  FROM counts
),
ranked AS (
  SELECT file_name, length_class, word, count,
         (row_number() OVER (PARTITION BY file_name, length_class ORDER BY count DESC, word))::INTEGER AS rank
  FROM classed
)
SELECT * FROM ranked WHERE rank <= 20"""
)
WORD_LENGTH_HISTOGRAM_SQL = (
    "WITH " + _TOKENS
    + """
SELECT file_name, length(word)::INTEGER AS word_length, sum(count)::BIGINT AS tokens,
       count(*)::BIGINT AS distinct_words
FROM counts GROUP BY file_name, length(word)"""
)

# Step-by-step cleaning.
LOWERCASE_SQL = "WITH " + _LINES + "\nSELECT file_name, line_no, lower(line) AS line FROM lines"
REPLACE_EM_DASH_SQL = (
    "WITH " + _LINES
    + "\nSELECT file_name, line_no, replace(lower(line), '—', ' ') AS line FROM lines"
)
SPLIT_CHUNKS_SQL = (
    "WITH " + _LINES
    + "\nSELECT file_name, line_no, string_split(replace(lower(line), '—', ' '), ' ') AS chunks FROM lines"
)
EXPLODE_CHUNKS_SQL = (
    "WITH c AS (" + SPLIT_CHUNKS_SQL + ")\n"
    "SELECT file_name, line_no, unnest(range(len(chunks)))::INTEGER AS pos, unnest(chunks) AS chunk FROM c"
)
STRIP_PUNCTUATION_SQL = (
    "WITH e AS (" + EXPLODE_CHUNKS_SQL + ")\n"
    f"SELECT file_name, line_no, pos, regexp_replace(chunk, '{P.ASCII_PUNCTUATION}', ' ', 'g') AS chunk FROM e"
)
STRIP_DIGITS_SQL = (
    "WITH e AS (" + EXPLODE_CHUNKS_SQL + ")\n"
    f"SELECT file_name, line_no, pos, regexp_replace(chunk, '{P.DIGIT_RUN}', ' ', 'g') AS chunk FROM e"
)
STRIP_URLS_SQL = (
    "WITH e AS (" + EXPLODE_CHUNKS_SQL + ")\n"
    f"SELECT file_name, line_no, pos, regexp_replace(chunk, '{P.LINK}', ' ', 'g') AS chunk FROM e"
)
SCRUB_TEXT_SQL = (
    "WITH e AS (" + EXPLODE_CHUNKS_SQL + ")\n"
    "SELECT file_name, line_no, pos, regexp_replace(regexp_replace(regexp_replace(chunk, "
    f"'{P.ASCII_PUNCTUATION}', ' ', 'g'), '{P.DIGIT_RUN}', ' ', 'g'), '{P.LINK}', ' ', 'g') AS chunk FROM e"
)
REMOVE_STOPWORDS_SQL = (
    "WITH s AS (" + SCRUB_TEXT_SQL + ")\n"
    "SELECT file_name, line_no, pos, coalesce(list_filter(regexp_extract_all(chunk, "
    f"'{P.NON_SPACE_RUN}'), lambda f: NOT list_contains({STOPS}, f))[-1], '') AS word FROM s"
)
DROP_EMPTY_SQL = "SELECT * FROM (" + REMOVE_STOPWORDS_SQL + ") WHERE word <> ''"

# Authors: the trimmed first author name of each distinct catalogue book.
AUTHOR_PROFILE_SQL = (
    r"""
WITH books AS (
  SELECT DISTINCT ON (book_id) book_id,
         regexp_replace(authors[1].name, '^["""
    + P.WHITE_SPACE
    + "]+|["
    + P.WHITE_SPACE
    + r"""]+$', '', 'g') AS author
  FROM catalog
),
alines AS (
  SELECT DISTINCT file_name, line_no, regexp_replace(line, '^\x{FEFF}', '') AS line, book_id
  FROM book_lines WHERE book_id IS NOT NULL
),
chunks AS (
  SELECT b.author, unnest(regexp_split_to_array(lower(l.line), '[ \r\n\x{2014}]')) AS chunk
  FROM alines l JOIN books b USING (book_id)
  WHERE b.author IS NOT NULL AND b.author <> ''
),
tokens AS (
  SELECT author, list_filter(regexp_extract_all(chunk, '"""
    + P.FRAGMENT
    + r"""'), lambda f: NOT list_contains("""
    + STOPS
    + """, f))[-1] AS word
  FROM chunks
),
counts AS (SELECT author, word, count(*)::BIGINT AS count FROM tokens WHERE word IS NOT NULL GROUP BY author, word),
m AS (
  SELECT author,
         sum(count)::BIGINT AS total_words,
         count(*)::BIGINT AS vocabulary_size,
         sum((length(word) + 1) * count)::BIGINT AS total_letters,
         sum(CASE WHEN length(word) + 1 > 7 THEN count ELSE 0 END)::BIGINT AS complex_words,
         sum(CASE WHEN length(word) + 1 <= 7 THEN count ELSE 0 END)::BIGINT AS small_words,
         sum(CASE WHEN length(word) + 1 > 7 AND length(word) + 1 <= 14 THEN count ELSE 0 END)::BIGINT
           AS medium_words,
         sum(CASE WHEN length(word) + 1 > 14 THEN count ELSE 0 END)::BIGINT AS large_words
  FROM counts GROUP BY author
)
SELECT author, total_words, vocabulary_size, total_letters, complex_words,
       small_words, medium_words, large_words, """
    + f"{_FOG} AS fog_index, {_CL} AS coleman_liau, {_SMOG} AS smog_grade FROM m"
)

# Name of each query computed here -> its reference SQL.
REFERENCE_SQL = {
    "lowercase": LOWERCASE_SQL,
    "replace_em_dash": REPLACE_EM_DASH_SQL,
    "split_chunks": SPLIT_CHUNKS_SQL,
    "explode_chunks": EXPLODE_CHUNKS_SQL,
    "strip_punctuation": STRIP_PUNCTUATION_SQL,
    "strip_digits": STRIP_DIGITS_SQL,
    "strip_urls": STRIP_URLS_SQL,
    "scrub_text": SCRUB_TEXT_SQL,
    "remove_stopwords": REMOVE_STOPWORDS_SQL,
    "drop_empty": DROP_EMPTY_SQL,
    "tokenize": TOKENIZE_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "small_words": SMALL_WORDS_SQL,
    "medium_words": MEDIUM_WORDS_SQL,
    "large_words": LARGE_WORDS_SQL,
    "total_words": TOTAL_WORDS_SQL,
    "vocabulary_size": VOCABULARY_SIZE_SQL,
    "total_letters": TOTAL_LETTERS_SQL,
    "complex_words": COMPLEX_WORDS_SQL,
    "length_class_totals": LENGTH_CLASS_TOTALS_SQL,
    "length_distribution": LENGTH_DISTRIBUTION_SQL,
    "length_class_shares": LENGTH_CLASS_SHARES_SQL,
    "fog_index": FOG_INDEX_SQL,
    "coleman_liau": COLEMAN_LIAU_SQL,
    "smog_grade": SMOG_GRADE_SQL,
    "corpus_profile": CORPUS_PROFILE_SQL,
    "author_profile": AUTHOR_PROFILE_SQL,
    "rank_words": RANK_WORDS_SQL,
    "top_words": TOP_WORDS_SQL,
    "top_words_by_class": TOP_WORDS_BY_CLASS_SQL,
    "word_cloud_weights": WORD_CLOUD_WEIGHTS_SQL,
    "word_length_histogram": WORD_LENGTH_HISTOGRAM_SQL,
}
