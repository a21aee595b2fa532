"""Queries that resolve typed author pairs to catalogue books and their texts.

Each function takes a SparkSession and the folder that holds the tables
(``{base}/{table}.parquet``) and returns a DataFrame.  ``Resolution`` builds
the shared intermediate tables once: the typed pairs, the author-level
matches, the resolution and the chosen downloads' keys are each used by
several later steps, so they are checkpointed to the shared checkpoint
folder.  Later plans then read them instead of repeating their whole
lineage at every use, and a lost executor cannot make two uses disagree.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators import catalog as C
from lexiscope.operators import frequency as freq
from lexiscope.operators import name_suggestions as N
from lexiscope.operators import readability as R
from lexiscope.operators import significance
from lexiscope.plans import profiles
from lexiscope.sources import responses as S
from lexiscope.sources import texts as X
from lexiscope.sources.storage import reliable_checkpoint, stored
from lexiscope.sources.tables import read_table


class Resolution:
    """The author-resolution pipeline over one folder of tables.

    ``ignore_case=True`` lets typed capitals validate an author; by default
    only the catalogue side is lower-cased, as the project's rules say.
    """

    def __init__(self, spark: SparkSession, base: str, ignore_case: bool = False):
        self.spark = spark
        self.base = base
        self.ignore_case = ignore_case

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("author_requests")

    @cached_property
    def catalog(self) -> DataFrame:
        return self.table("catalog")

    @cached_property
    def pairs(self) -> DataFrame:
        return reliable_checkpoint(C.parse_author_pairs(self.requests))

    @cached_property
    def books(self) -> DataFrame:
        return stored(C.searchable_books(self.catalog), "books")

    @cached_property
    def matches(self) -> DataFrame:
        """Author-level matches of both tiers: (tier, first, last, book...)."""
        return stored(C.match_books(C.author_queries(self.pairs), self.books), "author-matches")

    def search(self, tier: int) -> DataFrame:
        hits = self.matches.where(F.col("tier") == tier)
        return C.per_request(self.pairs, hits).select(
            "request_id", "slot", "book_id", "title", "download_count"
        )

    @cached_property
    def validated_top(self) -> DataFrame:
        return C.validate_top_hits(C.top_hits(self.matches), self.ignore_case)

    @cached_property
    def resolved(self) -> DataFrame:
        return reliable_checkpoint(C.resolve(self.pairs, self.validated_top))

    @cached_property
    def uris(self) -> DataFrame:
        return C.plain_text_uri(self.resolved, self.catalog)

    @cached_property
    def chosen_texts(self) -> DataFrame:
        return X.latest_text_per_uri(self.table("book_texts"))

    @cached_property
    def attached_keys(self) -> DataFrame:
        """(request_id, slot, uri, fetch_id) of resolved authors with a usable text."""
        chosen = self.chosen_texts.select("uri", "fetch_id")
        found = self.uris.where(F.col("uri").isNotNull()).join(chosen, "uri")
        return reliable_checkpoint(found.select("request_id", "slot", "uri", "fetch_id"))

    @cached_property
    def attached(self) -> DataFrame:
        texts = self.chosen_texts.select("fetch_id", "text")
        return self.attached_keys.join(texts, "fetch_id").select(
            "request_id", "slot", "uri", "fetch_id", "text"
        )

    @cached_property
    def accepted(self) -> DataFrame:
        return C.complete_pairs(self.attached_keys)


def parse_author_pairs(spark: SparkSession, base: str) -> DataFrame:
    """First and last names of both authors of every four-token request."""
    return C.parse_author_pairs(read_table(spark, base, "author_requests"))


def search_complete_works(spark: SparkSession, base: str) -> DataFrame:
    """Tier-1 matches: books matching 'complete', 'works' and both names."""
    return Resolution(spark, base).search(C.TIER_COMPLETE)


def search_any_works(spark: SparkSession, base: str) -> DataFrame:
    """Tier-2 matches: books matching both typed names."""
    return Resolution(spark, base).search(C.TIER_ANY)


def top_hit(spark: SparkSession, base: str) -> DataFrame:
    """The first-ranked hit of each (request, slot, tier) search."""
    r = Resolution(spark, base)
    return C.per_request(r.pairs, r.validated_top).select(
        "request_id", "slot", "tier", "book_id", "title", "download_count"
    )


def validate_author(spark: SparkSession, base: str) -> DataFrame:
    """Whether each top hit's first author is the typed author."""
    r = Resolution(spark, base)
    return C.per_request(r.pairs, r.validated_top).select(
        "request_id", "slot", "tier", "book_id", "valid"
    )


def resolve_books(spark: SparkSession, base: str) -> DataFrame:
    """Each typed author's book and whether it is complete works, partial or not found."""
    return Resolution(spark, base).resolved


def plain_text_uri(spark: SparkSession, base: str) -> DataFrame:
    """The plain-text URL of each resolved book."""
    return Resolution(spark, base).uris


def attach_text(spark: SparkSession, base: str) -> DataFrame:
    """Each resolved book's chosen download text."""
    return Resolution(spark, base).attached


def complete_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Requests whose two authors both have a text to analyse."""
    return Resolution(spark, base).accepted


def request_rejections(spark: SparkSession, base: str) -> DataFrame:
    """Every request that cannot be compared, with the first reason."""
    r = Resolution(spark, base)
    return C.request_rejections(r.requests, r.resolved, r.accepted)


def first_complete_request(spark: SparkSession, base: str) -> DataFrame:
    """Per session of retries, the first accepted request and attempts taken."""
    r = Resolution(spark, base)
    return C.first_complete_request(r.requests, r.accepted)


def resolution_summary(spark: SparkSession, base: str) -> DataFrame:
    """Counts of authors and distinct books per slot and status."""
    return C.resolution_summary(Resolution(spark, base).resolved)


def suggest_authors(spark: SparkSession, base: str, max_distance: int = 2) -> DataFrame:
    """Catalogue authors with nearly the same name for each typed author who was not found."""
    r = Resolution(spark, base)
    return N.suggest_authors(r.resolved, r.catalog, max_distance)


def catalog_at_request(spark: SparkSession, base: str) -> DataFrame:
    """Each chosen book's catalogue record as it was known when the request came in."""
    r = Resolution(spark, base)
    chosen = r.resolved.filter("book_id is not null").select("request_id", "slot", "book_id").join(r.requests.select("request_id", "submitted_at"), "request_id")
    return C.catalog_at_request(chosen, S.parse_catalog(r.table("search_responses"), keep=("fetched_at",)))


def compare_authors(spark: SparkSession, base: str) -> DataFrame:
    """Both authors of every accepted request, resolved and profiled side by side."""
    return compare_authors_of(Resolution(spark, base))


def _compared(r: Resolution) -> DataFrame:
    """(request_id, slot, uri, fetch_id) of both authors of accepted requests."""
    return r.attached_keys.join(r.accepted, "request_id", "left_semi")


def _compared_counts(r: Resolution) -> DataFrame:
    """(fetch_id, word, count) of each download chosen by an accepted request.

    Each download is counted once, however many requests chose it; results
    are joined to the requests afterwards.
    """
    texts = r.chosen_texts.join(_compared(r).select("fetch_id"), "fetch_id", "left_semi")
    return profiles.text_word_counts(texts, ("fetch_id",))


def compare_authors_of(r: Resolution) -> DataFrame:
    """The comparison table of one resolution pipeline."""
    stats = R.profile(_compared_counts(r), ("fetch_id",))
    return (
        r.resolved.join(_compared(r), ["request_id", "slot"])
        .join(stats, "fetch_id")
        .select(
            "request_id", "slot", "first", "last", "status", "book_id", "title", "uri",
            *R.PROFILE_COLUMNS,
        )
    )


def _per_author(r: Resolution, per_download: DataFrame, columns: list[str]) -> DataFrame:
    keys = _compared(r).select("request_id", "slot", "fetch_id")
    return keys.join(per_download, "fetch_id").select("request_id", "slot", *columns)


def compare_top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words of both authors of every accepted request."""
    r = Resolution(spark, base)
    top = freq.top_words(_compared_counts(r), ("fetch_id",), k)
    return _per_author(r, top, ["word", "count", "rank"])


def compare_top_words_by_class(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each length class of both compared authors."""
    r = Resolution(spark, base)
    top = freq.top_words_by_class(_compared_counts(r), ("fetch_id",), k)
    return _per_author(r, top, ["length_class", "word", "count", "rank"])


def compare_length_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each length class's share of the tokens of both compared authors."""
    r = Resolution(spark, base)
    totals = freq.length_class_totals(_compared_counts(r), ("fetch_id",))
    shares = freq.length_class_shares(totals, ("fetch_id",))
    return _per_author(r, shares, ["length_class", "tokens", "share"])


def compare_word_cloud_weights(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """Word-cloud words and weights of both authors of every accepted request."""
    r = Resolution(spark, base)
    cloud = freq.word_cloud_weights(_compared_counts(r), ("fetch_id",), k)
    return _per_author(r, cloud, ["word", "count", "rank", "weight"])


def comparison_significance(spark: SparkSession, base: str, passage_words: int = 200) -> DataFrame:
    """Whether the scores of two compared authors differ by more than chance.

    Each pair of texts is tested once, however many requests compare it.
    """
    r = Resolution(spark, base)
    text = lambda slot: F.max(F.when(F.col("slot") == slot, F.col("fetch_id"))).alias(f"fetch_id_{slot}")
    requests = stored(_compared(r).groupBy("request_id").agg(text(0), text(1)), "compared")
    texts = r.chosen_texts.join(_compared(r).select("fetch_id"), "fetch_id", "left_semi")
    scores = stored(significance.passage_scores(texts, "fetch_id", passage_words), "passage-scores")
    keys = ["fetch_id_0", "fetch_id_1"]
    tested = stored(significance.significance(requests.select(*keys).distinct(), scores, "fetch_id"), "significance")
    return requests.join(tested, keys).select("request_id", "score", "mean_0", "mean_1", "p_value")


# Downloaded texts.


def latest_text_per_uri(spark: SparkSession, base: str) -> DataFrame:
    """Each plain-text URL's latest successful download."""
    return X.latest_text_per_uri(read_table(spark, base, "book_texts"))


def download_queue(spark: SparkSession, base: str) -> DataFrame:
    """The texts that must still be downloaded before requests can be compared.

    One row per URL: how many requests wait for it and since when, and how often
    and when a download of it last failed.  A request waits if both its authors
    have a book with a plain text, and one of the two texts is not there yet.
    """
    r = Resolution(spark, base)
    downloads = r.table("book_texts")
    needed = (
        r.uris.where(F.col("uri").isNotNull()).groupBy("request_id")
        .agg(F.count("*").alias("_slots"), F.collect_set("uri").alias("_uris")).where(F.col("_slots") == 2)
        .select("request_id", F.explode("_uris").alias("uri"))
        .join(X.usable_downloads(downloads).select("uri"), "uri", "left_anti")
    )
    waiting = needed.join(r.requests.select("request_id", "submitted_at"), "request_id").groupBy("uri").agg(
        F.count("*").alias("waiting_requests"), F.min("submitted_at").alias("first_requested_at")
    )
    tried = downloads.groupBy("uri").agg(
        F.count_distinct("fetch_id").alias("_tries"), F.max("fetched_at").alias("last_tried_at")
    )
    return waiting.join(tried, "uri", "left").select(
        "uri", "waiting_requests", "first_requested_at", F.coalesce("_tries", F.lit(0)).cast("long").alias("failed_downloads"), "last_tried_at"
    )


def text_to_lines(spark: SparkSession, base: str) -> DataFrame:
    """Numbered lines of each chosen download."""
    return X.text_to_lines(latest_text_per_uri(spark, base))


def download_profile(spark: SparkSession, base: str) -> DataFrame:
    """Profile of each chosen download, one corpus per URL."""
    return profiles.text_profile(latest_text_per_uri(spark, base), ("uri",))


def download_top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each chosen download, one corpus per URL."""
    counts = profiles.text_word_counts(latest_text_per_uri(spark, base), ("uri",))
    return freq.top_words(counts, ("uri",), k).select("uri", "word", "count", "rank")


# Stored search responses.


def parse_catalog(spark: SparkSession, base: str) -> DataFrame:
    """One book row per result of each usable stored search response."""
    return S.parse_catalog(read_table(spark, base, "search_responses"))


def upsert_catalog_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue mirror built from all stored responses, newest fetch winning."""
    parsed = S.parse_catalog(read_table(spark, base, "search_responses"), keep=("fetched_at",))
    return S.newest_book_records(parsed.where(F.col("book_id").isNotNull()))


def resolve_stored_responses(spark: SparkSession, base: str) -> DataFrame:
    """Both authors of every request resolved from the stored responses."""
    pairs = C.parse_author_pairs(read_table(spark, base, "author_requests"))
    latest = S.latest_usable_response(read_table(spark, base, "search_responses"))
    hit = F.col("first_result")
    checked = latest.join(pairs, ["request_id", "slot"]).select(
        "request_id", "slot", "tier",
        hit.getField("id").alias("book_id"),
        hit.getField("title").alias("title"),
        F.try_element_at(hit.getField("formats"), F.lit(C.PLAIN_TEXT)).alias("uri"),
        C.author_matches(F.col("first"), F.col("last"), hit.getField("authors")).alias("valid"),
    )
    return C.resolve_with_uri(pairs, checked)
