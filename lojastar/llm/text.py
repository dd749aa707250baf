"""Text helpers shared by the corpus operators, as built-in Spark expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separators: str) -> Column:
    """The words of a text as an array; ``separators`` is a regular expression
    for what lies between two words. Null and blank texts have no words."""
    return F.coalesce(F.array_remove(F.split(text, separators), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Words between white space (space and the control characters 9 to 13)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def document_key(doc_id: Column, text: Column) -> Column:
    """A key that tells apart rows that share an id but not their text."""
    return F.xxhash64(doc_id, text)
