"""Expressions over filing files and company identifiers."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingscope.functions.text import LINE_BREAK_CLASS, strip_whitespace

CIK_WIDTH = 10

# Header markers of an EDGAR submission text file, in the priority order a line
# is checked against them.
HEADER_MARKERS: list[tuple[str, str]] = [
    ("report_type", "CONFORMED SUBMISSION TYPE:"),
    ("filed_text", "FILED AS OF DATE:"),
    ("period_text", "CONFORMED PERIOD OF REPORT:"),
]


def pad_cik(col: Column, width: int = CIK_WIDTH) -> Column:
    """Left-pad with zeros to ``width`` characters; longer values are never truncated."""
    return F.when(F.length(col) < width, F.lpad(col, width, "0")).otherwise(col)


def file_name(path: Column) -> Column:
    """Last ``/``-separated segment of a relative path."""
    return F.element_at(F.split(path, "/"), -1)


def header_fields(content: Column) -> Column:
    """Struct of ``report_type``, ``filed_text`` and ``period_text`` read from header lines.

    Every line is checked against the markers in priority order and sets at most
    one field; the value is the text between the line's first and second colon,
    stripped of white space.  A later line overwrites an earlier one.  One pass
    over the lines that hold a marker collects all three fields.
    """
    names = [name for name, _ in HEADER_MARKERS]

    def has_marker(line: Column) -> Column:
        return reduce(or_, [line.contains(marker) for _, marker in HEADER_MARKERS])

    def overwrite(fields: Column, line: Column) -> Column:
        value = strip_whitespace(F.coalesce(F.get(F.split(line, ":", 3), F.lit(1)), F.lit("")))
        field = F.coalesce(*[F.when(line.contains(marker), name) for name, marker in HEADER_MARKERS])
        return F.struct(*[F.when(field == name, value).otherwise(fields[name]).alias(name) for name in names])

    unset = F.struct(*[F.lit(None).cast("string").alias(name) for name in names])
    return F.aggregate(F.filter(F.split(content, LINE_BREAK_CLASS), has_marker), unset, overwrite)


def parse_compact_date(col: Column) -> Column:
    """``yyyyMMdd`` of exactly eight ASCII digits naming a real date; anything else is NULL."""
    return F.when(col.rlike("^[0-9]{8}$"), F.try_to_date(col, "yyyyMMdd"))


def cik_windows(name: Column, width: int = CIK_WIDTH) -> Column:
    """Distinct substrings of ``width`` characters of a file name (empty if shorter)."""
    windows = F.transform(F.sequence(F.lit(1), F.length(name) - width + 1), lambda i: F.substring(name, i, width))
    return F.when(F.length(name) >= width, F.array_distinct(windows)).otherwise(F.array().cast("array<string>"))
