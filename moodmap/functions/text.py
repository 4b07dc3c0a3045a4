"""Column expressions for post text.

Java regular expressions treat ``\\s`` and ``\\w`` as ASCII only, so the
character classes below spell out Unicode whitespace and word characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Unicode whitespace: tab to carriage return, the file/group/record/unit
#: separators, space, next-line and every Unicode space separator.
WHITESPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
#: Characters that split cleaned text besides whitespace. ``:-@`` is the
#: range ``: ; < = > ? @``, so the hyphen does not split.
CLEAN_SEPARATORS = WHITESPACE + r"!\"#',.:-@"
#: Word characters: Unicode letters, digits and the underscore.
WORD_CHARS = r"\p{L}\p{N}_"
#: ASCII punctuation stripped from word edges by the valence scorer.
ASCII_PUNCTUATION = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~"""


def clean_text(text: Column) -> Column:
    """Remove links, split on whitespace and markup characters, keep all-letter pieces.

    ``http`` (case-sensitive, also inside a word) and the non-space run after
    it are deleted; the remaining pieces that consist only of Unicode letters
    are joined with single spaces.
    """
    no_links = F.regexp_replace(text, rf"http[^{WHITESPACE}]+", "")
    # A piece is a maximal run of non-separators. Every match takes one whole
    # piece; the group is empty unless the piece consists of letters only.
    sep = CLEAN_SEPARATORS
    pieces = F.regexp_extract_all(no_links, F.lit(rf"(\p{{L}}++)(?![^{sep}])|[^{sep}]++"), 1)
    return F.array_join(F.filter(pieces, lambda p: p != ""), " ")


def word_runs(text: Column) -> Column:
    """Maximal runs of letters, digits and underscore, in order."""
    return F.regexp_extract_all(text, F.lit(f"[{WORD_CHARS}]+"), 0)


def tokenize(clean: Column, min_len: int = 3) -> Column:
    """Lowercase cleaned text and keep word runs of at least ``min_len`` code points."""
    if min_len <= 1:
        return word_runs(F.lower(clean))
    # Maximal runs only: a shorter run cannot start a match, a longer one matches whole.
    return F.regexp_extract_all(F.lower(clean), F.lit(f"[{WORD_CHARS}]{{{min_len},}}"), 0)


def lower_words(text: Column) -> Column:
    """The distinct lowercase word runs of raw text, used by keyword tracking."""
    return F.array_distinct(word_runs(F.lower(text)))


def whitespace_pieces(text: Column) -> Column:
    """Non-empty pieces of text split on Unicode whitespace."""
    return F.filter(F.split(text, f"[{WHITESPACE}]+"), lambda p: p != "")


def strip_edge_punctuation(word: Column) -> Column:
    """Remove ASCII punctuation from both ends of a word."""
    return F.regexp_replace(word, f"^[{ASCII_PUNCTUATION}]+|[{ASCII_PUNCTUATION}]+$", "")
