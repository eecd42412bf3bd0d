"""Helpers for tokenizing text and for formatting and parsing word count lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches everything except Unicode whitespace and the four separator control characters.
_WORD = r"(?U)[^\s\x1c-\x1f]+"
_COUNT_LINE = r"(?s)\A\((.*),([0-9]+)\)\z"


def words(text: Column) -> Column:
    """Split on whitespace into non-empty words, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def split_literal(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, preserving empty tokens."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    pattern = "".join(f"\\x{{{ord(char):x}}}" for char in delimiter)
    return F.split(text, pattern, -1)


def format_count_line(word: Column, count: Column) -> Column:
    """Format a word and its count as ``(word,count)``."""
    return F.concat(F.lit("("), word, F.lit(","), count.cast("string"), F.lit(")"))


def parse_count_line(line: Column) -> tuple[Column, Column]:
    """Parse a line from :func:`format_count_line`. The word may contain commas and parentheses."""
    word = F.regexp_extract(line, _COUNT_LINE, 1)
    return word, F.regexp_extract(line, _COUNT_LINE, 2).cast("long")
