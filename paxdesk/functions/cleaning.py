"""Normalisation of review text and sentiment annotations."""

from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.domain import SENTIMENTS
from paxdesk.functions.arrays import literal_array

# HTML entity replacements, URL and mention patterns, and the character allowlist.
# The characters are enumerated because the JVM matches such a class about ten times faster than one using ranges.
ENTITIES = {"&amp;": " and ", "&lt;": " ", "&gt;": " "}
URL = r"https?://\S+|www\.\S+"
MENTION = r"@\w+"
ALLOWED_CHARACTERS = ascii_letters + digits + ".,!?'-"

MIN_CLEAN_LENGTH = 3


def clean_text(text: Column | str) -> Column:
    """Normalise text to single-spaced lowercase ASCII, removing HTML entities, URLs, mentions and symbols."""
    may_contain_url = F.contains(text, F.lit("://")) | F.contains(text, F.lit("www."))
    for entity, replacement in ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(replacement))
    text = F.when(may_contain_url, F.regexp_replace(text, URL, " ")).otherwise(text)
    text = F.regexp_replace(text, MENTION, " ")
    # Symbols and whitespace both collapse to a single space, so one pattern handles mixed runs of them.
    text = F.regexp_replace(text, f"[^{ALLOWED_CHARACTERS}]+", " ")
    return F.lower(F.trim(text))


def survives_cleaning(text: Column | str) -> Column:
    """Check whether the cleaned text meets the minimum length.

    Cleaning never removes an alphabetic word between two spaces. Finding one short-circuits the check for nearly
    every row, so reports that only count reviews avoid the cost of cleaning them.
    """
    has_plain_word = F.rlike(
        text, F.lit(f" [{ascii_letters}]{{{MIN_CLEAN_LENGTH},}}+ ")
    )
    return has_plain_word | (F.length(clean_text(text)) >= MIN_CLEAN_LENGTH)


def sentiment_label(sentiment: Column | str) -> Column:
    """Map a sentiment name (case-insensitive) to its numeric label, or null if it is unknown."""
    position = F.array_position(literal_array(SENTIMENTS), F.lower(sentiment))
    return (F.nullifzero(position) - 1).cast("int")


def sentiment_name(label: Column) -> Column:
    """Map a numeric label to its sentiment name."""
    return F.get(literal_array(SENTIMENTS), label)


def fill_null(value: Column | str, default: str) -> Column:
    """Replace nulls with ``default``."""
    return F.coalesce(value, F.lit(default))


def fill_null_or_empty(value: Column | str, default: str) -> Column:
    """Replace nulls and empty strings with ``default``."""
    return fill_null(F.nullif(value, F.lit("")), default)
