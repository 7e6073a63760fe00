"""Tokenizers and text measures as JVM-side column expressions.

Four tokenizers give different answers on the same text and are kept apart:

* whitespace tokens -- maximal runs of characters that are not Unicode white
  space (the White_Space property plus the information separators U+001C..U+001F),
  case and punctuation kept;
* word tokens -- maximal runs of Unicode letters, numbers and underscore;
* ASCII-cleaned tokens -- everything but ASCII letters, digits and ASCII white
  space deleted, lower-cased, split at white space runs with empty edge pieces kept;
* letter tokens -- word tokens that may be joined by runs of the division sign,
  so ``3÷4`` is one token.

Java's ``\\s`` and ``\\w`` are ASCII-only, so every class is spelled out.
All of these run inside whole-stage code generation; no Python is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space: the separator categories Z*, the controls TAB..CR and NEL,
# plus U+001C..U+001F, which str.split also treats as white space.
WHITESPACE_CLASS = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"
WS_TOKEN = r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]+"
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD_TOKEN = WORD_CHAR + "+"
LETTER_TOKEN = WORD_CHAR + "+(?:÷+" + WORD_CHAR + "+)*"
# ASCII cleaning keeps letters, digits and the white space of Java's \s.
ASCII_DROP = r"[^a-zA-Z0-9 \t\n\x0B\f\r]"
ASCII_SPACE_RUN = r"[ \t\n\x0B\f\r]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ws_tokens(text) -> Column:
    """Array of whitespace tokens; null for null text, [] for blank text."""
    return F.regexp_extract_all(_col(text), F.lit(WS_TOKEN), 0)


def ws_token_count(text) -> Column:
    """Number of whitespace tokens; null for null text."""
    return F.regexp_count(_col(text), F.lit(WS_TOKEN))


def ws_token_chars(text) -> Column:
    """Total code points over all whitespace tokens (all non-white-space characters)."""
    return F.length(F.regexp_replace(_col(text), WHITESPACE_CLASS, ""))


def word_tokens(text) -> Column:
    """Word tokens of the lower-cased text: ``don't`` gives ``don`` and ``t``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_TOKEN), 0)


def letter_tokens(text) -> Column:
    """Letter tokens of the lower-cased text; runs of ``÷`` may join word runs."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_TOKEN), 0)


def ascii_tokens(text) -> Column:
    """ASCII-cleaned, lower-cased pieces split at white space, empty edge pieces kept."""
    cleaned = F.lower(F.regexp_replace(_col(text), ASCII_DROP, ""))
    return F.split(cleaned, ASCII_SPACE_RUN, -1)


def count_occurrences(text, term: str) -> Column:
    """Non-overlapping, left-to-right count of ``term`` in ``text`` after lower-casing both.

    Removing every match and measuring the lost length counts the same matches a
    left-to-right scan finds, without a regex engine.  Null text counts 0.
    """
    needle = term.lower()
    if not needle:
        raise ValueError("term must not be empty")
    lowered = F.lower(_col(text))
    removed = F.length(lowered) - F.length(F.replace(lowered, F.lit(needle), F.lit("")))
    return F.coalesce((removed / F.lit(len(needle))).cast("bigint"), F.lit(0).cast("bigint"))


def split_lines(text) -> Column:
    """Lines of a text, split at ``\\n``."""
    return F.split(_col(text), "\n", -1)
