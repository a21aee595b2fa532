"""Column expressions of the cleaning rules.

Every function maps Columns to a Column built only from Spark's own
functions, so the whole chain stays inside the JVM (no Python worker).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiscope.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stop_list(stop_words: Iterable[str] | None) -> list[str]:
    """The stop list to use: the default one when none is given."""
    return list(P.DEFAULT_STOP_WORDS if stop_words is None else stop_words)


def strip_bom(text: Column | str) -> Column:
    """Removes one leading U+FEFF (a byte-order mark) from a text or line."""
    t = _col(text)
    return F.when(t.startswith("\ufeff"), F.substring(t, 2, 2**31 - 1)).otherwise(t)


def trim_white_space(text: Column | str) -> Column:
    """Removes outer white space (tab to CR, U+001C to U+0020, U+0085, Z*)."""
    ws = P.WHITE_SPACE
    return F.regexp_replace(_col(text), f"^[{ws}]+|[{ws}]+$", "")


def lowercase(text: Column | str) -> Column:
    """Lower-cases character by character, so a capital sigma is the same letter anywhere in a word."""
    return F.lower(F.translate(_col(text), "\u03a3", "\u03c3"))


def replace_em_dash(text: Column | str) -> Column:
    """Turns every em dash (U+2014) into one space; other dashes stay."""
    return F.translate(_col(text), "\u2014", " ")


def split_chunks(text: Column | str) -> Column:
    """Cuts at every single space, keeping empty pieces."""
    return F.split(_col(text), " ", -1)


def strip_punctuation(chunk: Column | str) -> Column:
    """Replaces each ASCII punctuation character with one space."""
    return F.regexp_replace(_col(chunk), P.ASCII_PUNCTUATION, " ")


def strip_digits(chunk: Column | str) -> Column:
    """Replaces each run of decimal digits with one space."""
    return F.regexp_replace(_col(chunk), P.DIGIT_RUN, " ")


def strip_urls(chunk: Column | str) -> Column:
    """Replaces each http(s) link with one space."""
    return F.regexp_replace(_col(chunk), P.LINK, " ")


def scrub(chunk: Column | str) -> Column:
    """Punctuation, then digit runs, then links become spaces, in that order.

    Since ':' '/' and '.' are gone before the link step, that step only
    matters when links are stripped on their own (``strip_urls``).
    """
    return strip_urls(strip_digits(strip_punctuation(chunk)))


def whitespace_tokens(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(_col(text), F.lit(P.NON_SPACE_RUN), 0)


def _last_kept(fragments: Column, stop_words: Iterable[str] | None) -> Column:
    stops = stop_list(stop_words)
    kept = F.filter(fragments, lambda f: ~f.isin(stops)) if stops else fragments
    # get() is NULL past the end, so an empty array gives NULL under ANSI mode.
    return F.get(kept, F.size(kept) - 1)


def last_content_fragment(scrubbed: Column | str, stop_words: Iterable[str] | None = None) -> Column:
    """The last white-space-separated fragment that is not a stop word, or ''."""
    return F.coalesce(_last_kept(whitespace_tokens(scrubbed), stop_words), F.lit(""))


KEEP_LAST = "last"
KEEP_ALL = "all"


def _kept(fragments: Column, stop_words: Iterable[str] | None) -> Column:
    stops = stop_list(stop_words)
    return F.filter(fragments, lambda f: ~f.isin(stops)) if stops else fragments


def _fragments(chunk: Column, links_first: bool) -> Column:
    if links_first:
        # Links go before punctuation, so the link pattern can match.
        return F.regexp_extract_all(strip_urls(chunk), F.lit(P.FRAGMENT), 0)
    return F.regexp_extract_all(chunk, F.lit(P.FRAGMENT), 0)


def chunk_token(chunk: Column, stop_words: Iterable[str] | None = None, links_first: bool = False) -> Column:
    """The token of one lower-cased chunk, or NULL when it leaves no word.

    Extracting the runs that are neither white space, punctuation nor digits
    is the same as scrubbing the chunk and splitting it at white space.
    """
    return _last_kept(_fragments(chunk, links_first), stop_words)


def chunk_words(
    chunk: Column,
    stop_words: Iterable[str] | None = None,
    keep: str = KEEP_LAST,
    links_first: bool = False,
) -> Column:
    """The tokens of one lower-cased chunk as an array (at most one by default)."""
    if keep == KEEP_ALL:
        return _kept(_fragments(chunk, links_first), stop_words)
    if keep != KEEP_LAST:
        raise ValueError(f"keep must be {KEEP_LAST!r} or {KEEP_ALL!r}")
    # Taking a slice names the fragments once, so the pattern runs once per chunk.
    return F.slice(_kept(_fragments(chunk, links_first), stop_words), -1, 1)


def line_chunks(line: Column | str) -> Column:
    """A line lower-cased and cut at spaces, line breaks and em dashes."""
    return F.split(lowercase(line), P.CHUNK_BREAK, -1)


def line_tokens(
    line: Column | str,
    stop_words: Iterable[str] | None = None,
    keep: str = KEEP_LAST,
    links_first: bool = False,
) -> Column:
    """All tokens of a line or whole text, in order, as an array.

    The text is lower-cased and cut into chunks at spaces, line breaks and em
    dashes.  By default each chunk yields at most one token, its last
    fragment that is not a stop word; ``keep="all"`` keeps every such
    fragment instead, and ``links_first=True`` removes http(s) links before
    punctuation so that they are dropped whole.  A leading U+FEFF is removed
    by the readers (``distinct_lines``, ``text_lines``), not here, so that
    exactly one is dropped.
    """
    chunks = line_chunks(line)
    return F.flatten(F.transform(chunks, lambda c: chunk_words(c, stop_words, keep, links_first)))


def measured_length(word: Column | str, pad: int = P.LENGTH_PAD) -> Column:
    """wlen: the number of characters of a word plus the pad (default 1)."""
    return F.length(_col(word)) + F.lit(pad)


def length_class(wlen: Column) -> Column:
    """'small', 'medium' or 'large' from the measured length."""
    return (
        F.when(wlen <= P.SMALL_MAX_WLEN, F.lit("small"))
        .when(wlen <= P.MEDIUM_MAX_WLEN, F.lit("medium"))
        .otherwise(F.lit("large"))
    )


def text_lines(text: Column | str) -> Column:
    """A whole text as an array of lines.

    Lines end at LF, CR or CRLF; one leading U+FEFF is dropped; a final break
    does not start an extra empty line, and an empty text has no lines.
    """
    whole = strip_bom(text)
    body = F.regexp_replace(whole, r"(\r\n|\r|\n)\z", "")
    return F.when(whole == "", F.array().cast("array<string>")).otherwise(
        F.split(body, P.LINE_BREAK, -1)
    )
