"""Expressions that split raw CSV lines and parse their fields into typed values."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from pennant.functions import ColumnOrName, quoted
from pennant.functions.text import whole

AMOUNT_TYPE = "decimal(18,2)"

# Required format for each data type. Spark's casts alone also accept ' 7', '1d', 'NaN' and
# '2025-1-5', and would round an amount with a third decimal place.
VALUE_PATTERNS = {
    "int": r"[+-]?\d++",
    "bigint": r"[+-]?\d++",
    "double": r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?",
    AMOUNT_TYPE: r"[+-]?\d{1,16}(?:\.\d\d?)?",
    "date": r"(?!0000)\d{4}-\d\d-\d\d",
}

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def is_empty_line(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.ltrim(line, F.lit(" \t")) == ""


def split_fields(column: str) -> Column:
    """Split a column of CSV lines into arrays of unquoted, untrimmed fields, keeping trailing empty fields.

    A double-quoted field may contain commas, and escapes a quote by doubling it.
    """
    line = quoted(column)
    return F.expr(f"""
        CASE WHEN contains({line}, '"') THEN
            transform(
                regexp_extract_all({line} || ',', r'({_QUOTED_FIELD}|[^,]*+),'),
                field -> if(
                    field RLIKE r'{whole(_QUOTED_FIELD)}',
                    replace(substring(field, 2, length(field) - 2), '""', '"'),
                    field
                )
            )
        ELSE split({line}, ',') END
    """)


def parse_csv_line(line: str) -> list[str]:
    """Split a single CSV line, such as a header, using the same rules as `split_fields`."""
    fields = re.findall(f"({_QUOTED_FIELD}|[^,]*+),", f"{line},")
    return [
        field[1:-1].replace('""', '"') if re.fullmatch(_QUOTED_FIELD, field) else field
        for field in fields
    ]


def parse_field_sql(field_sql: str, data_type: str) -> str:
    """Return SQL that parses `field_sql` as `data_type`, giving null for missing, empty or malformed values."""
    if data_type == "string":
        return f"CASE WHEN {field_sql} != '' THEN {field_sql} END"
    return f"CASE WHEN {field_sql} RLIKE r'{whole(VALUE_PATTERNS[data_type])}' THEN try_cast({field_sql} AS {data_type}) END"


def parse_iso_or_us_date(column: str) -> Column:
    """Parse a date strictly as yyyy-MM-dd or MM/dd/yyyy, or return null if it is invalid."""
    us_date_pattern = whole(r"(\d\d)/(\d\d)/(\d{4})")
    return F.expr(
        parse_field_sql(
            f"regexp_replace({quoted(column)}, r'{us_date_pattern}', '$3-$1-$2')",
            "date",
        )
    )
