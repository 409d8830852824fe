"""String expressions for tags, names and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, as_column, quoted

# Unicode whitespace and the four ASCII separators, U+001C to U+001F, for use in a regex character class.
WHITE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"


def has_text_sql(column: str) -> str:
    """Return a SQL predicate that is true unless the value is blank (null, empty or all whitespace). Never null.

    `trim` is not enough because it leaves tabs and non-breaking spaces. Nearly every value starts
    with a printable ASCII character, so two byte comparisons act as a fast path that skips the regex.
    """
    identifier = quoted(column)
    return f"({identifier} IS NOT NULL AND ({identifier} >= '!' AND {identifier} <= '~' OR {identifier} RLIKE r'[^{WHITE_SPACE}]'))"


def has_text(column: str) -> Column:
    """Check whether the column's value is non-blank."""
    return F.expr(has_text_sql(column))


def blank_to_null(column: str) -> Column:
    """Replace blank values with null, leaving other values and the column name unchanged."""
    return F.expr(
        f"CASE WHEN {has_text_sql(column)} THEN {quoted(column)} END AS {quoted(column)}"
    )


def null_to_empty(value: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def whole(pattern: str) -> str:
    """Anchor a regex to match the entire value, with `.` matching anything but a line feed."""
    return rf"(?d)\A(?:{pattern})\z"


def is_full_match(value: ColumnOrName, pattern: str) -> Column:
    """Check whether the regex matches the entire value."""
    return as_column(value).rlike(whole(pattern))


def top_level_prefix(object_key: ColumnOrName) -> Column:
    """Return the part of an object key before the first slash, or the full key if it has none."""
    return F.substring_index(object_key, "/", 1)
