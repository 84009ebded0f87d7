"""Strict parsers for feed values. All return null for invalid input instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Failed casts incur exception overhead, so these patterns validate everything except leap years.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_DAY_PATTERN = "(?!023|0[469]31|1131)(?:0[1-9]|1[0-2])(?:[12][0-9]|0[1-9]|3[01])"
_YMD_PATTERN = rf"\A{_YEAR_PATTERN}{_MONTH_DAY_PATTERN}\z"
_MDY_PATTERN = rf"\A{_MONTH_DAY_PATTERN}{_YEAR_PATTERN}\z"

_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def _try_make_date(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, month, day).try_cast("date")


def parse_ymd(text: Column | str) -> Column:
    """Parse a YYYYMMDD date."""
    digits = F.trim(text)
    parsed_date = _try_make_date(
        digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(digits.rlike(_YMD_PATTERN), parsed_date)


def parse_mdy(text: Column | str) -> Column:
    """Parse an MMDDYYYY date, tolerating missing leading zeros or extra trailing characters."""
    digits = F.lpad(F.trim(text), 8, "0")
    parsed_date = _try_make_date(
        digits.substr(5, 4), digits.substr(1, 2), digits.substr(3, 2)
    )
    return F.when(digits.rlike(_MDY_PATTERN), parsed_date)


def parse_whole_number(text: Column | str) -> Column:
    """Parse a decimal number as a 64-bit integer, rounding half away from zero.

    The magnitude is checked as a double first, because exact arithmetic on a value such as
    `1e-999999999` would stall the task.
    """
    number = F.trim(text)
    magnitude = F.abs(number.try_cast("double"))
    rounded = number.try_cast("decimal(20,0)").try_cast("long")
    return F.when(number.rlike(_SHORT_INTEGER_PATTERN), number.try_cast("long")).when(
        number.rlike(_DECIMAL_PATTERN),
        F.when(magnitude < 0.1, 0).when(magnitude < 1e19, rounded),
    )
