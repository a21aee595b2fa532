"""Matching typed author pairs to catalogue books.

The reading tool behind the request tables asked the catalogue for
"complete works <first> <last>" (tier 1), then for "<first> <last>"
(tier 2), looked only at the first result and accepted it if its first
author was the person typed.  Here the same decisions are joins between a
requests table and a catalogue table.

Scale: the search is a substring match, which a plain join cannot express.
A typed name has no white space, so it lies within one word of a title or
author name.  The catalogue's distinct words are cut into their parts, which
meet the typed names as equal strings.  Each distinct typed author is then
looked up by the name that the fewest books contain, and only these books are
checked term by term with ``contains``.  This is exact, no request is compared
with every book, and each distinct author is searched once however often
people type it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators.reading_order import with_previous
from lexiscope.sources.storage import reliable_checkpoint, stored
from lexiscope.sources.tables import distinct_books

PAIR_KEY = ("request_id", "slot")
AUTHOR_KEY = ("first", "last")
TIER_COMPLETE = 1
TIER_ANY = 2
COMPLETE_WORKS_TERMS = ("complete", "works")
STATUS_COMPLETE = "complete"
STATUS_PARTIAL = "partial"
STATUS_NOT_FOUND = "not_found"
PLAIN_TEXT = "text/plain"
#: A request names two authors by a first and a last name each.
PAIR_TOKENS = 4
#: Typed names meet the words that contain them by so many characters at most.
PART = 16


def request_words(line: Column | str) -> Column:
    """The white-space-separated pieces of a request line; a NULL line has none."""
    return F.coalesce(T.whitespace_tokens(line), F.array().cast("array<string>"))


def request_tokens(requests: DataFrame) -> DataFrame:
    """(request_id, tokens, n_tokens): white-space-separated pieces of each line."""
    return requests.select("request_id", request_words("line").alias("tokens")).withColumn("n_tokens", F.size("tokens"))


def _drop_last_char(c: Column) -> Column:
    return F.substring(c, F.lit(1), F.char_length(c) - 1)


def parse_author_pairs(requests: DataFrame) -> DataFrame:
    """Two rows (slots 0 and 1) per request line of exactly four tokens.

    Slot 0 is token 1 and token 2 without its last character (meant to be
    the comma); slot 1 is tokens 3 and 4.  Nothing else is changed.
    """
    t = F.col("tokens")
    pairs = F.array(
        F.struct(F.lit(0).alias("slot"), t[0].alias("first"), _drop_last_char(t[1]).alias("last")),
        F.struct(F.lit(1).alias("slot"), t[2].alias("first"), t[3].alias("last")),
    )
    return (
        request_tokens(requests)
        .where(F.col("n_tokens") == PAIR_TOKENS)
        .select("request_id", F.inline(pairs))
    )


def searchable_books(catalog: DataFrame) -> DataFrame:
    """Distinct books with ``fields``: lower-cased title and author names.

    NULL titles and names are left out, so they contain nothing.
    """
    names = F.transform(F.coalesce(F.col("authors"), F.array()), lambda a: F.lower(a.getField("name")))
    fields = F.array_compact(F.concat(F.array(F.lower(F.col("title"))), names))
    return distinct_books(catalog).select(
        "book_id", "title", "download_count", "authors", "formats", fields.alias("fields")
    )


def author_queries(pairs: DataFrame) -> DataFrame:
    """(tier, first, last, terms): both searches for each distinct typed author."""
    authors = pairs.select(*AUTHOR_KEY).distinct()
    names = [F.lower(F.col("first")), F.lower(F.col("last"))]
    tier1 = authors.select(
        F.lit(TIER_COMPLETE).alias("tier"), *AUTHOR_KEY,
        F.array(*(F.lit(t) for t in COMPLETE_WORKS_TERMS), *names).alias("terms"),
    )
    tier2 = authors.select(F.lit(TIER_ANY).alias("tier"), *AUTHOR_KEY, F.array(*names).alias("terms"))
    return tier1.unionByName(tier2)


def word_index(books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(word, book_id) of every word in the books' fields, and (word, books) with the number of its books.

    Both are stored: Spark would guess the size of exploded rows far too low, and
    might send them whole to the driver for a broadcast.
    """
    words = F.array_distinct(F.flatten(F.transform("fields", T.whitespace_tokens)))
    held = stored(books.select(F.explode(words).alias("word"), "book_id"), "book-words")
    return held, stored(held.groupBy("word").agg(F.count("*").alias("books")), "words")


def _tasks(rows: DataFrame) -> int:
    """The number of tasks for rows that become many more than their bytes tell."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _parts(word: Column) -> Column:
    """All substrings of up to ``PART`` characters, repeated ones included."""
    size = F.char_length(word)
    starts = F.sequence(F.lit(1), size)
    return F.flatten(F.transform(starts, lambda i: F.transform(F.sequence(F.lit(1), F.least(F.lit(PART), size - i + 1)), lambda n: F.substring(word, i, n))))


def words_with(terms: DataFrame, words: DataFrame) -> DataFrame:
    """(term, word, books): each of the distinct ``terms`` with all of ``words`` that contain it.

    Longer terms meet words by their first ``PART`` characters and are then checked.
    """
    keyed = terms.withColumn("_part", F.left("term", F.lit(PART)))
    # Dealt out by number, as few bytes of words become many parts.  Only the terms of a semi join can be broadcast.
    parts = words.repartition(_tasks(words), "word").select("word", "books", F.explode(_parts(F.col("word"))).alias("_part"))
    met = stored(parts.join(keyed.select("_part"), "_part", "left_semi").distinct(), "word-parts")
    return met.join(keyed, "_part").where(F.col("word").contains(F.col("term"))).select("term", "word", "books")


def candidate_books(queries: DataFrame, books: DataFrame, index: tuple[DataFrame, DataFrame]) -> DataFrame:
    """``queries`` with the book_id of each book that contains the query's two rarest terms.

    Books are found by the rarest term.  Those that lack the next one are dropped inside
    the join: their number grows with the square of the tables, and they are never moved.
    ``queries`` and ``index``, a :func:`word_index`, should be stored.
    """
    query_key = ["tier", *AUTHOR_KEY]
    held, words = index
    wanted = queries.select(*query_key, F.explode(F.array_distinct("terms")).alias("term")).where(F.col("term") != "")
    found = stored(words_with(wanted.select("term").distinct(), words), "term-words")
    frequency = found.groupBy("term").agg(F.sum("books").alias("books"))
    terms = F.sort_array(F.collect_list(F.struct(F.coalesce("books", F.lit(0)), F.col("term").alias("term")))).getField("term")
    rarest = stored(
        wanted.join(frequency, "term", "left").groupBy(*query_key).agg(terms.alias("_terms"))
        .select(*query_key, F.get("_terms", F.lit(0)).alias("term"), F.coalesce(F.get("_terms", F.lit(1)), F.lit("")).alias("_next")), "rarest-terms",
    )
    searched = found.join(rarest.select("term"), "term", "left_semi").select("term", "word")
    # No term holds white space, so none is found across two fields.
    texts = books.select("book_id", F.array_join("fields", "\n").alias("_text"))
    term_books = stored(searched.join(held, "word").select("term", "book_id").distinct().join(texts, "book_id"), "term-books")
    # Both sides are dealt out by number: whichever of them Spark broadcasts, many tasks build and check the candidates.
    asked = queries.join(rarest, query_key).repartition(_tasks(queries), *query_key)
    met = asked.join(term_books.repartition(_tasks(term_books), "book_id"), "term")
    return met.where(F.col("_text").contains(F.col("_next"))).drop("term", "_next", "_text")


def match_books(
    queries: DataFrame, books: DataFrame, index: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """Every (tier, first, last) query with each book that matches it.

    A book matches when every term is a substring of its lower-cased title or
    of one of its lower-cased author names.  Terms hold no white space.  ``index``
    may be a prebuilt ``word_index(books)``, so that a stream reuses it for every batch.
    """
    query_key = ["tier", *AUTHOR_KEY]
    candidates = candidate_books(stored(queries, "author-queries"), books, index or word_index(books))
    hit = F.forall("terms", lambda t: F.exists("fields", lambda f: f.contains(t)))
    matches = stored(candidates.join(books.select("book_id", "fields"), "book_id").where(hit).select(*query_key, "book_id"), "matches")
    return matches.join(books, "book_id").select(
        *query_key, "book_id", "title", "download_count", "authors", "formats"
    )


def per_request(pairs: DataFrame, by_author: DataFrame) -> DataFrame:
    """Expands author-level rows to every (request_id, slot) that typed them."""
    return pairs.join(by_author, list(AUTHOR_KEY))


def top_hits(matches: DataFrame) -> DataFrame:
    """The first-ranked hit per (tier, first, last).

    Largest download_count first (NULL lowest), ties by smaller book_id.
    """
    rank = F.struct(
        F.col("download_count").isNotNull(),
        F.coalesce(F.col("download_count"), F.lit(0)),
        -F.col("book_id"),
    )
    best = F.max_by(F.struct("book_id", "title", "download_count", "authors", "formats"), rank)
    return matches.groupBy("tier", *AUTHOR_KEY).agg(best.alias("_hit")).select(
        "tier", *AUTHOR_KEY, "_hit.*"
    )


def author_matches(first: Column, last: Column, authors: Column, ignore_case: bool = False) -> Column:
    """Whether the first listed author is the typed one.

    The name is split at white space; token 1 without its last character
    (the comma of "Family, Given") lower-cased must equal ``last`` and token
    2 lower-cased must equal ``first``.  By default only the catalogue side
    is lower-cased, so typed capitals never match; ``ignore_case=True``
    lower-cases the typed names too.
    """
    if ignore_case:
        first, last = F.lower(first), F.lower(last)
    toks = T.whitespace_tokens(F.get(authors, 0).getField("name"))
    ok = (
        (F.size(toks) >= 2)
        & (F.lower(_drop_last_char(F.get(toks, 0))) == last)
        & (F.lower(F.get(toks, 1)) == first)
    )
    return F.coalesce(ok, F.lit(False))


def validate_top_hits(top: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Adds ``valid`` to top hits keyed by (tier, first, last)."""
    return top.withColumn(
        "valid", author_matches(F.col("first"), F.col("last"), F.col("authors"), ignore_case)
    )


def resolve(pairs: DataFrame, validated: DataFrame) -> DataFrame:
    """Each typed author's book: valid tier-1 hit, else valid tier-2 hit.

    ``validated`` is keyed by (tier, first, last); both slots of every pair
    are reported.  book_id and title are NULL for not_found.  The hits are stored
    before the join: read from an aggregate by the same key, they would keep Spark
    from splitting the requests for a popular author over tasks.
    """
    best = reliable_checkpoint(_lowest_tier(validated, AUTHOR_KEY, ("book_id", "title")))
    return pairs.join(best, list(AUTHOR_KEY), "left").select(
        "request_id", "slot", "first", "last", _status(F.col("_hit.tier")).alias("status"), "_hit.book_id", "_hit.title"
    )


def _lowest_tier(results: DataFrame, keys, columns) -> DataFrame:
    """Per key, ``_hit``: the valid result of the lowest tier.

    With one row per key, a single join brings hits back to the requests.
    """
    hit = F.struct("tier", *columns)
    return results.where(F.col("valid") & F.col("book_id").isNotNull()).groupBy(*keys).agg(F.min_by(hit, "tier").alias("_hit"))


def _status(tier: Column) -> Column:
    return (
        F.when(tier == TIER_COMPLETE, F.lit(STATUS_COMPLETE)).when(tier == TIER_ANY, F.lit(STATUS_PARTIAL)).otherwise(F.lit(STATUS_NOT_FOUND))
    )


def resolve_with_uri(pairs: DataFrame, checked: DataFrame) -> DataFrame:
    """Resolution from per-(request_id, slot, tier) first results.

    ``checked`` holds request_id, slot, tier, valid, book_id, title and uri of
    each search's first result.  Returns (request_id, slot, status, book_id,
    title, uri), one row per pair; a tier without a row does not pass.
    """
    best = _lowest_tier(checked, PAIR_KEY, ("book_id", "title", "uri"))
    return pairs.join(best, list(PAIR_KEY), "left").select(
        "request_id", "slot", _status(F.col("_hit.tier")).alias("status"), "_hit.book_id", "_hit.title", "_hit.uri"
    )


def plain_text_uri(resolved: DataFrame, catalog: DataFrame) -> DataFrame:
    """(request_id, slot, book_id, uri) for resolved authors.

    uri is the book's format under exactly ``text/plain``; variants such as
    ``text/plain; charset=utf-8`` do not count.
    """
    formats = distinct_books(catalog).select(
        "book_id", F.try_element_at("formats", F.lit(PLAIN_TEXT)).alias("uri")
    )
    found = resolved.where(F.col("status") != STATUS_NOT_FOUND)
    return found.join(formats, "book_id", "left").select("request_id", "slot", "book_id", "uri")


def catalog_at_request(chosen: DataFrame, records: DataFrame) -> DataFrame:
    """Each chosen book's catalogue record as the latest response before the request gave it.

    ``chosen`` holds request_id, slot, book_id and submitted_at; ``records`` are parsed
    results with their ``fetched_at``.  Ties go to the larger response_id, then the
    smaller position.  Books not seen by then have NULLs.

    Requests and records are put in one order of book and time, and cut into ranges
    of it, so that a popular book is spread over many tasks.
    """
    record = F.struct(F.col("fetched_at").alias("seen_at"), "response_id", "title", F.try_element_at("formats", F.lit(PLAIN_TEXT)).alias("uri"), "download_count")
    order = ["_time", "_asks", "_response", "_place"]
    seen = records.select("book_id", F.col("fetched_at").alias("_time"), F.lit(False).alias("_asks"), F.col("response_id").alias("_response"), (-F.col("position")).alias("_place"), record.alias("_record"))
    asked = chosen.select("book_id", F.col("submitted_at").alias("_time"), F.lit(True).alias("_asks"), F.col("request_id").alias("_response"), F.col("slot").alias("_place"))
    events = seen.unionByName(asked, allowMissingColumns=True).repartitionByRange("book_id", *order).withColumn("_range", F.spark_partition_id())
    found = with_previous(reliable_checkpoint(events), ["book_id"], F.col("_range"), order, "_record", "_known")
    return found.filter("_asks").select(
        F.col("_response").alias("request_id"), F.col("_place").alias("slot"), "book_id",
        "_known.seen_at", "_known.response_id", "_known.title", "_known.uri", "_known.download_count",
    )


def complete_pairs(attached: DataFrame) -> DataFrame:
    """Request ids with a text for both slot 0 and slot 1."""
    return (
        attached.groupBy("request_id")
        .agg(F.count_distinct("slot").alias("_slots"))
        .where(F.col("_slots") == 2)
        .select("request_id")
    )


def request_rejections(
    requests: DataFrame, resolved: DataFrame, accepted: DataFrame
) -> DataFrame:
    """Every request not accepted, with the first reason that applies.

    no_input (NULL or blank line), token_count (not four tokens), not_found
    (a slot unresolved) or no_text (resolved, but some slot has no usable
    plain-text download).
    """
    toks = request_tokens(requests)
    missing = (
        resolved.groupBy("request_id")
        .agg(F.max((F.col("status") == STATUS_NOT_FOUND).cast("int")).alias("_missing"))
    )
    reason = (
        F.when(F.col("n_tokens") == 0, F.lit("no_input"))
        .when(F.col("n_tokens") != PAIR_TOKENS, F.lit("token_count"))
        .when(F.col("_missing") == 1, F.lit("not_found"))
        .otherwise(F.lit("no_text"))
    )
    return (
        toks.join(accepted, "request_id", "left_anti")
        .join(missing, "request_id", "left")
        .select("request_id", reason.alias("reason"), F.col("n_tokens").cast("int").alias("n_tokens"))
    )


def first_complete_request(requests: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per session, the first accepted request and the attempts it took.

    Requests are ordered by (submitted_at, request_id), whatever order they
    were stored in.  One row per session with an accepted request.
    """
    order = F.struct("submitted_at", "request_id")
    first = (
        requests.join(accepted, "request_id", "left_semi")
        .groupBy("session_id")
        .agg(F.min(order).alias("_first"))
    )
    counted = (
        requests.join(first, "session_id")
        .where(order <= F.col("_first"))
        .groupBy("session_id", "_first")
        .agg(F.count(F.lit(1)).alias("attempts"))
    )
    return counted.select(
        "session_id",
        F.col("_first.request_id").alias("request_id"),
        F.col("_first.submitted_at").alias("submitted_at"),
        "attempts",
    )


def resolution_summary(resolved: DataFrame) -> DataFrame:
    """Authors and distinct books per (slot, status)."""
    return resolved.groupBy("slot", "status").agg(
        F.count(F.lit(1)).alias("authors"),
        F.count_distinct("book_id").alias("distinct_books"),
    )
