"""Words as the native text jobs see them: A-Z in lower case, and anything but ASCII letters, digits and non-ASCII
characters between them."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BETWEEN_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: For text in lower case.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lowered(text: Column) -> Column:
    """The text with A-Z, and no other letters, in lower case; '' for NULL."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def spaced(text: Column) -> Column:
    """The words of a text with one space between them."""
    return F.trim(F.regexp_replace(lowered(text), BETWEEN, " "))


def word_count(words: Column) -> Column:
    """How many words a text holds that has one space between them."""
    spaces = F.length(words) - F.length(F.translate(words, " ", ""))
    return F.when(words == "", 0).otherwise(spaces + 1).cast("long")


def pieces(text: Column) -> Column:
    """The words of a text, in any case, with an empty string before or after them where the text has other characters."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), BETWEEN_ANY_CASE, -1)


def piece_count(words: Column) -> Column:
    """How many of the ``pieces`` of a text are words."""
    first, last = (words[0] == "").cast("long"), (F.element_at(words, -1) == "").cast("long")
    return F.when(F.size(words) == 1, 1 - first).otherwise(F.size(words) - first - last)


def lowered_word(word: Column) -> Column:
    """``lowered`` for a word; quick for words without other letters than A-Z and a-z."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(lowered(word))
