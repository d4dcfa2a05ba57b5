"""Column helpers for texts."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
