"""Line parsers and landing tables for the member and redemption feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.documents import json_text, with_parsed_document
from milepost.functions.text import null_if_any
from milepost.storage import tables
from milepost.storage.declaration import Table

# Field order of a member line after the leading pipe. Only some files include the post code.
MEMBER_LINE_LAYOUT = (
    "record_type",
    "member_name",
    "member_id",
    "enrollment_date",
    "last_flight_date",
    "tier_code",
    "agent_name",
    "state",
    "country",
    "dob",
    "is_active",
    "post_code",
)
# Values that represent null in member files.
_NULL_MARKERS = ("", "NULL", "null")
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one type of source file.

    Attributes:
        parse: Replaces the `line` column with the table's feed columns, `is_record` (false for
            lines that are silently skipped) and `error` (null for lines that can be loaded).
    """

    name: str
    table: Table
    parse: Callable[[DataFrame], DataFrame]
    header_lines: int
    stage_name: str
    batch_prefix: str


def parse_member_lines(lines: DataFrame) -> DataFrame:
    """Parse pipe-delimited lines into trimmed string columns, allowing missing or extra fields."""
    line = F.col("line")
    error = F.when(line == "", "line is empty").when(
        line.contains(_REPLACEMENT_CHAR), "line holds bytes that are not UTF-8"
    )
    fields = {
        name: null_if_any(F.trim(F.get("_fields", position)), _NULL_MARKERS)
        for position, name in enumerate(MEMBER_LINE_LAYOUT, start=1)
        if name in tables.MEMBER_FEED_FIELDS
    }
    return (
        lines.withColumn("_fields", F.split(line, r"\|"))
        .withColumns({**fields, "is_record": F.lit(True), "error": error})
        .drop("line", "_fields")
    )


def parse_redemption_lines(lines: DataFrame) -> DataFrame:
    """Validate each line as one JSON value, keep the raw payload and extract the member ID."""
    columns = {
        "member_id": json_text("document", "member_id"),
        "raw_payload": F.col("line"),
        "is_record": F.trim("line") != "",
        "error": F.when(
            F.col("document").isNull(), "line is not one well-formed JSON value"
        ),
    }
    return (
        with_parsed_document(lines, "line")
        .withColumns(columns)
        .drop("line", "document")
    )


MEMBER_FEED = Feed(
    name="members",
    table=tables.RAW_MEMBER_FEED,
    parse=parse_member_lines,
    header_lines=1,
    stage_name="@RAW.STAGE_MEMBER_FEED",
    batch_prefix="BATCH_MBR_",
)
REDEMPTION_FEED = Feed(
    name="redemptions",
    table=tables.REDEMPTION_DOCUMENTS,
    parse=parse_redemption_lines,
    header_lines=0,
    stage_name="@RAW.STAGE_REDEMPTION_FEED",
    batch_prefix="BATCH_RED_",
)
FEEDS = (MEMBER_FEED, REDEMPTION_FEED)
