"""Clause segmentation for compound reviews."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.arrays import bind
from paxdesk.functions.words import WORD_CHARACTERS

# Clause delimiters: a semicolon or conjunction with its surrounding whitespace, or the end of a sentence.
# Conjunctions match without a trailing word boundary.
CONNECTIVE = (
    r"\s*;\s*"
    r"|\s*,\s*(?:but|however|although|while|and|yet)\s*"
    r"|\s+(?:but|however|although|while|and\s+you|and\s+they|and\s+we|and\s+my|and\s+the)\s*"
)
SENTENCE_END = r"\. |\n+"

MIN_CLAUSE_LENGTH = 6

# Performance guards that do not affect matches: the first fails fast on letters and on spaces before ordinary words,
# and the second tries each whitespace run only once, which keeps the search linear.
_NOT_IN_RUNNING_TEXT = r"(?!\w)(?! (?!(?iu:but|however|although|while|and))\w)"
_WHITESPACE_RUN_START = r"(?:\G|(?<!\s))"
_MENTION = f"@[{WORD_CHARACTERS}]+"

# Unicode whitespace plus the four ASCII information separators.
_SPACE = r"\s\x1C-\x1F"
_BOUNDARY = f"{_NOT_IN_RUNNING_TEXT}(?iU)(?:{_WHITESPACE_RUN_START}(?:{CONNECTIVE})|{SENTENCE_END})".replace(
    r"\s", f"[{_SPACE}]"
)
_TRIM_PREFIX_PATTERN = f"(?sU)[^@{_SPACE},.-](?:.*[^{_SPACE}])?"
_TRIM_WHITESPACE_PATTERN = f"(?sU)[^{_SPACE}](?:.*[^{_SPACE}])?"


def clauses(text: Column) -> Column:
    """Split text into ordered clauses with mentions removed. Fall back to the whole trimmed text if none remain."""
    pieces = F.transform(
        F.split(text, _BOUNDARY),
        lambda piece: F.regexp_extract(piece, _TRIM_PREFIX_PATTERN, 0),
    )
    valid_clauses = F.filter(
        F.transform(pieces, _remove_mentions),
        lambda piece: F.length(piece) >= MIN_CLAUSE_LENGTH,
    )
    return bind(
        valid_clauses,
        lambda valid: F.when(F.size(valid) > 0, valid).otherwise(F.array(_strip(text))),
    )


def _remove_mentions(piece: Column) -> Column:
    return F.when(
        F.contains(piece, F.lit("@")), _strip(F.regexp_replace(piece, _MENTION, ""))
    ).otherwise(piece)


def _strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.regexp_extract(text, _TRIM_WHITESPACE_PATTERN, 0)
