"""Text cleaning and decoding expressions.

Every function here returns a Spark ``Column`` built from built-in
expressions, so it runs inside whole-stage codegen with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the silver scrub keeps: ASCII letters and digits, space (U+0020),
# comma, period, apostrophe (U+0027) and double quote. Everything else is
# deleted; a run of deleted characters goes in one replacement.
SCRUB_DELETE_PATTERN = "[^a-zA-Z0-9 ,.'\"]+"

# The text a null becomes before scrubbing, as the silver layer writes it.
NULL_TEXT = "None"


def scrub_text(col: Column | str, null_as: str | None = NULL_TEXT) -> Column:
    """Delete every character outside the scrub alphabet.

    No trimming and no case change. ``null_as`` is the text a null turns into
    first (the silver layer uses ``"None"``); pass ``None`` to keep nulls.
    Scrubbing is idempotent: the output holds only kept characters.
    """
    c = F.col(col) if isinstance(col, str) else col
    if null_as is not None:
        c = F.coalesce(c, F.lit(null_as))
    return F.regexp_replace(c, SCRUB_DELETE_PATTERN, "")


def decode_utf8(col: Column | str) -> Column:
    """Binary bytes as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (Spark counts code points, not UTF-16 units)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)
