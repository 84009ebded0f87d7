"""Derived attributes for members and redemptions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from milepost import codes
from milepost.functions.text import normalize_code


def calendar_age(dob: Column | str, as_of: date) -> Column:
    """Return the age reached in the year of `as_of`, whether or not the birthday has passed."""
    return as_of.year - F.year(dob)


def completed_age(dob: Column | str, as_of: date) -> Column:
    """Return the age in completed years on the `as_of` date."""
    is_before_birthday = F.month(dob) * 100 + F.day(dob) > as_of.month * 100 + as_of.day
    return calendar_age(dob, as_of) - is_before_birthday.cast("int")


def age_group(age: Column) -> Column:
    """Return the age bucket used in reports."""
    return (
        F.when(age < 25, "Under 25")
        .when(age < 40, "25-39")
        .when(age < 60, "40-59")
        .otherwise("60+")
    )


def stale_flag(last_flight: Column | str, as_of: Column | str) -> Column:
    """Return Y if the member is stale on the `as_of` date, N if not, or null with no flight."""
    is_stale = F.datediff(as_of, last_flight) > codes.STALE_AFTER_DAYS
    return F.when(is_stale, codes.STALE).when(~is_stale, codes.FRESH)


def tier_name(tier_code: Column) -> Column:
    """Return the display name of a tier code."""
    name_exprs = (
        F.when(tier_code == code, name) for code, name in codes.TIER_NAMES.items()
    )
    return F.coalesce(*name_exprs, F.lit("Unknown"))


def partner_type(partner: Column | str, home_partner: str) -> Column:
    """Return INTERNAL for the home partner and ALLIANCE_PARTNER otherwise, including for null."""
    is_home_partner = normalize_code(partner) == home_partner.upper()
    return F.when(is_home_partner, codes.INTERNAL).otherwise(codes.ALLIANCE_PARTNER)
