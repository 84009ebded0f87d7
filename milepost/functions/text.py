"""String cleaning and formatting functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and uppercase. Tabs and other whitespace are kept, so such codes won't match."""
    return F.upper(F.trim(text))


def normalize_label(text: Column | str) -> Column:
    """Apply `normalize_code` and replace null with an empty string, for grouping in reports."""
    return F.coalesce(normalize_code(text), F.lit(""))


def null_if_any(text: Column, null_values: tuple[str, ...]) -> Column:
    """Replace any of the given placeholder values with null."""
    return F.when(~text.isin(*null_values), text)


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes in a path without converting plus signs to spaces."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def format_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as `yyyy-MM-dd HH:mm:ss.SSS`, truncating to milliseconds.

    `date_format` would convert it through the session time zone and shift times that fall in a
    daylight saving gap.
    """
    text = timestamp.cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 3), 3, "0"))


def format_compact_timestamp(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as `yyyyMMdd_HHmmss`."""
    return F.translate(timestamp.cast("string").substr(1, 19), " -:", "_")


def record_hash(*cols: Column | str) -> Column:
    """Return the MD5 hex digest of the pipe-delimited columns, treating nulls as empty strings."""
    return F.md5(F.concat_ws("|", *(F.coalesce(col, F.lit("")) for col in cols)))
