"""String matching and display formatting."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTML special characters. The ampersand must come first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the substrings. Returns null for null input."""
    return reduce(or_, (text.contains(substring) for substring in substrings))


def default_if_null(text: Column | str, default: str) -> Column:
    """Replace null with ``default``."""
    return F.coalesce(text, F.lit(default))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike ``trim``, which removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def plain_number(value: Column) -> Column:
    """Format a number with up to two decimals and no exponent or trailing zeros, e.g. 100, 5.2, -0.05."""
    return F.call_function("format_number", value, F.lit("0.##"))


def format_thousands(value: Column) -> Column:
    """Format a number as an integer with thousands separators, e.g. 12,345."""
    return F.format_number(value, 0)


def duration_text(seconds: Column) -> Column:
    """Format whole seconds as H:MM:SS. Hours never roll over into days: 90000 is '25:00:00'."""
    mm, ss = (
        F.lpad(part.cast("string"), 2, "0")
        for part in (F.floor(seconds % 3600 / 60), seconds % 60)
    )
    return F.concat(
        F.floor(seconds / 3600).cast("string"), F.lit(":"), mm, F.lit(":"), ss
    )


def escape_html(text: Column) -> Column:
    """Escape text for use in HTML content and attribute values."""
    for character, entity in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
