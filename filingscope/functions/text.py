"""Text expressions for filings: line flattening, section extraction, cleaning, tokens.

All functions return Spark Columns built from built-in SQL functions, so they
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming or counting words: the
# Unicode white-space set (tab, line feed, vertical tab, form feed, carriage
# return, the four information separators, space, next line, no-break space,
# Ogham space mark, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]
# The same characters as a plain string, for trimming without a regex scan.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Line boundaries used when splitting a file into lines: line feed, vertical
# tab, form feed, the file/group/record separators, next line, line separator
# and paragraph separator (carriage returns are normalised away on read).
LINE_BREAK_CLASS = "[\\n\\x0B\\f\\x1C\\x1D\\x1E\\x85\\u2028\\u2029]"

# Section headings of a filing.  Each start heading is followed by a lazy
# capture that ends at the next "ITEM <digit> <end word>" heading.
SECTION_PATTERNS: dict[str, str] = {
    "mda": (
        "ITEM.{0,20}MANAGEMENT.{0,10}DISCUSSION.{0,10}ANALYSIS.{0,10}OF.{0,10}FINANCIAL"
        "(.*?)ITEM.{0,3}\\p{Nd}.{0,4}QUANTITATIVE"
    ),
    "market_risk": (
        "ITEM.{0,20}QUANTITATIVE.{0,10}AND.{0,10}QUALITATIVE.{0,10}DISCLOSURES.{0,10}ABOUT"
        "(.*?)ITEM.{0,3}\\p{Nd}.{0,4}CONTROLS"
    ),
    "risk_factors": "ITEM.{0,20}RISK.{0,10}FACTORS.{0,10}(.*?)ITEM.{0,3}\\p{Nd}.{0,4}UNREGISTERED",
}

# Case-insensitive (Unicode-aware), and "." excludes only the line feed.
_SECTION_FLAGS = "(?iud)"


def normalize_newlines(col: Column) -> Column:
    """Turn every CR LF pair and every remaining CR into LF."""
    return F.regexp_replace(col, "\\r\\n?", "\n")


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (inner runs are kept)."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def flatten_lines(col: Column) -> Column:
    """Each line feed becomes one space, then outer white space is removed.

    Inner runs of spaces are kept on purpose: character offsets of the flat text
    are what the model windows slice on.
    """
    return strip_whitespace(F.translate(col, "\n", " "))


def extract_section(col: Column, section: str) -> tuple[Column, Column]:
    """All non-overlapping spans of a section, joined by one space, and their count.

    ``section`` names a preset in ``SECTION_PATTERNS`` or is itself a pattern with
    one capturing group.  Returns ``(text, n_spans)``; the text is NULL when no
    span matches and both are NULL for NULL input.
    """
    pattern = _SECTION_FLAGS + SECTION_PATTERNS.get(section, section)
    spans = F.regexp_extract_all(col, F.lit(pattern), 1)
    text = F.when(F.size(spans) > 0, F.array_join(spans, " "))
    return text, F.when(col.isNotNull(), F.size(spans).cast("int"))


def word_count(col: Column) -> Column:
    """Number of maximal runs of non-white-space characters; NULL stays NULL."""
    return F.regexp_count(col, F.lit(NON_WHITESPACE_CLASS + "+")).cast("int")


def normalize_text(col: Column) -> Column:
    """Lower-case, then every run outside ASCII letters, digits and hyphen becomes one space."""
    return F.regexp_replace(F.lower(col), "[^a-z0-9-]+", " ")


def split_whitespace(col: Column) -> Column:
    """Tokens separated by runs of white space, with no empty tokens; NULL stays NULL."""
    return F.filter(F.split(col, WHITESPACE_CLASS + "+"), lambda t: t != "")


def remove_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens equal to any of ``words``, keeping order and repeats.

    The word list becomes a hashed set literal (``INSET``), so the check is a
    constant-time lookup per token.
    """
    word_list = sorted(set(words))
    if not word_list:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(word_list))


def alphabetic_tokens(tokens: Column) -> Column:
    """Keep tokens made only of letters (for cleaned text: a-z only)."""
    return F.filter(tokens, lambda t: t.rlike("^\\p{L}+$"))


def slice_text(col: Column, start: int, stop: int) -> Column:
    """Zero-based, half-open window of code points; shorter or empty past the end."""
    return F.substring(col, start + 1, max(stop - start, 0))


def model_words(col: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(col), F.lit("[\\p{L}\\p{N}_]{2,}"), 0)


def word_ngrams(words: Column, n_lo: int, n_hi: int) -> Column:
    """All n-grams for n from ``n_lo`` to ``n_hi``: shorter ones first, each in text order.

    The words are bound to a variable first, so that they are computed once per
    text and not once per n-gram.
    """
    return F.get(F.transform(F.array(words), lambda bound: _ngrams(bound, n_lo, n_hi)), F.lit(0))


def _ngrams(words: Column, n_lo: int, n_hi: int) -> Column:
    def grams_of(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - n + 1)
        grams = F.transform(starts, lambda i: F.array_join(F.slice(words, i, F.lit(n)), " "))
        return F.when(F.size(words) >= n, grams).otherwise(F.array().cast("array<string>"))

    parts = [grams_of(n) for n in range(n_lo, n_hi + 1)]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def adjacent_pairs(tokens: Column) -> Column:
    """Bigrams of adjacent tokens within one list, written ``first second``."""
    return word_ngrams(tokens, 2, 2)


def letter_profile(tokens: Column, letters: str = "abcdefgh") -> Column:
    """Mean per-token counts of each letter of ``letters``; NULL for an empty list.

    Equivalent to averaging, over all tokens, a vector whose element j counts the
    occurrences of ``letters[j]`` in the token.
    """
    joined = F.array_join(tokens, "")
    n = F.size(tokens)
    counts = [
        (F.length(joined) - F.length(F.replace(joined, F.lit(ch), F.lit("")))).cast("double") / n
        for ch in letters
    ]
    return F.when(n > 0, F.array(*counts))


def encode_tokens(tokens: Column) -> Column:
    """A token list as one text cell: a JSON array of strings."""
    return F.to_json(tokens)


def decode_tokens(text: Column) -> Column:
    """The token list back from its JSON text (parsed as data, never evaluated)."""
    return F.from_json(text, "array<string>")
