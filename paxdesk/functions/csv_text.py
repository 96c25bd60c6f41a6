"""Column expressions that parse CSV text into records, fields and typed values.

Spark's CSV reader applies one schema to all files, but each upload has its own header. These expressions parse every
file against its own header in a single scan.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from paxdesk.functions.times import from_epoch_micros

# A quote opens a quoted field only at the start of a field; elsewhere, as in 9" screen, it is a literal. A record ends
# at the next line break outside quoted fields. Possessive quantifiers avoid regex stack overflows on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_OPEN_QUOTED_FIELD}"?|"|\r(?!\n))++'
_FIELD = rf'\G({_OPEN_QUOTED_FIELD}"|(?!")[^,]*+),'
_ENDS_IN_QUOTES = (
    rf'\A(?:(?:{_OPEN_QUOTED_FIELD}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)

# Accepted formats for ids, numbers and timestamps.
_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,2})?\z"
_TIME = r"\A\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4}\z"


def records(csv_text: Column | str) -> Column:
    """Split CSV text into non-empty records, including the header."""
    return F.regexp_extract_all(csv_text, F.lit(_RECORD), 0)


def fields(record: Column | str) -> Column:
    """Split a record into raw fields, stopping before any quoted field that does not end with its closing quote."""
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), 1)


def ends_in_quotes(record: Column) -> Column:
    """Check whether a record, or its first line, ends inside an unterminated quoted field."""
    return record.rlike(_ENDS_IN_QUOTES)


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(F.startswith(field, F.lit('"')), unquoted)
        .otherwise(field)
    )


def as_integer(value: Column) -> Column:
    """Parse plain digits with an optional minus sign as a 64-bit integer; return null if invalid."""
    return _null_unless_matches(value, _INTEGER).try_cast("bigint")


def as_decimal(value: Column) -> Column:
    """Parse a decimal number as a double; return null if invalid."""
    return _null_unless_matches(value, _DECIMAL).try_cast("double")


def as_utc_time(value: Column) -> Column:
    """Parse a timestamp like ``2024-03-05 14:07:09 -0700`` and convert it to UTC; return null if invalid."""
    return from_epoch_micros(
        F.unix_micros(_null_unless_matches(value, _TIME).try_cast("timestamp"))
    )


def _null_unless_matches(value: Column, pattern: str) -> Column:
    return F.when(F.rlike(value, F.lit(pattern)), value)
