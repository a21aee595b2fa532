"""Character classes, patterns and the default stop list of the cleaning rules.

The patterns are written so that Java regular expressions (Spark) and RE2
(DuckDB) read them the same way: no shorthand classes such as ``\\w`` or
``\\s``, whose meaning differs between engines, only explicit ranges and
Unicode properties.
"""

from __future__ import annotations

# A line break inside a whole text: CRLF counts as one break.
LINE_BREAK = r"\r\n|\r|\n"

# What ends a chunk when a text is cut into words: a space, a line break or
# an em dash (U+2014).  Tabs and no-break spaces do not end a chunk.
CHUNK_BREAK = "[ \r\n\u2014]"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"

# A run of Unicode decimal digits (category Nd, so Arabic-Indic digits too).
DIGIT_RUN = r"\p{Nd}+"

# An http(s) link: an optional "www" plus any character, two host labels and
# path segments.  A label character is a Unicode letter, digit or underscore.
LINK = r"https?://(www.)?[\p{L}\p{N}_]+\.[\p{L}\p{N}_]+(/[\p{L}\p{N}_]+)*/?"

# White space that separates fragments: tab to CR, U+001C to U+0020, U+0085
# and the Unicode space separators.
WHITE_SPACE = r"\t-\r\x1c-\x20\x{85}\p{Z}"

# A maximal run of characters that are not white space.
NON_SPACE_RUN = "[^" + WHITE_SPACE + "]+"

# A maximal run that is neither white space, ASCII punctuation nor a digit:
# exactly the fragments left after punctuation and digits become spaces.
FRAGMENT = r"[^!-/:-@\[-`{-~\p{Nd}" + WHITE_SPACE + "]+"

# The default English stop list (153 words), in alphabetical order.  It keeps
# "would" and "let", which the project counts as words.
DEFAULT_STOP_WORDS: tuple[str, ...] = tuple(
    """
    a about above after again against ain all am an and any are aren as at be because been
    before being below between both but by can couldn d did didn do does doesn doing don down
    during each few for from further had hadn has hasn have haven having he her here hers
    herself him himself his how i if in into is isn it its itself just ll m ma me mightn more
    most mustn my myself needn no nor not now o of off on once only or other our ours
    ourselves out over own re s same shan she should shouldn so some such t than that the
    their theirs them themselves then there these they this those through to too under until
    up ve very was wasn we were weren what when where which while who whom why will with won
    wouldn y you your yours yourself yourselves
    """.split()
)

# Length classes measure wlen = characters + LENGTH_PAD, as the project always
# has (its tokens used to carry a trailing space).  Small: wlen <= 7; medium:
# 7 < wlen <= 14; large: wlen > 14.  Complex words are those with wlen > 7.
LENGTH_PAD = 1
SMALL_MAX_WLEN = 7
MEDIUM_MAX_WLEN = 14
