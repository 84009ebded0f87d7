"""Detect schema drift in feeds and content changes in reloaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.documents import (
    explode_children,
    json_type,
    json_value,
    with_parsed_document,
)
from milepost.functions.measures import ingestion_span
from milepost.operators.skew import lookup
from milepost.plans.documents import STANDARD_LAYOUT, TRANSACTIONS_KEY
from milepost.sources.feeds import MEMBER_LINE_LAYOUT
from milepost.sources.inbox import number_archived_lines
from milepost.storage.scratch import materialize_unless_small
from milepost.storage.tables import MEMBER_FEED_FIELDS

# The field count includes the empty field before the leading pipe delimiter.
_FIELDS_WITH_POST_CODE = len(MEMBER_LINE_LAYOUT) + 1
_STANDARD_FIELDS = _FIELDS_WITH_POST_CODE - 1
# Header and detail records.
_RECORD_TYPES = ("H", "D")


def member_line_shapes(archive_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per member file, record type and field count."""
    fields = F.split("line", r"\|")
    record_type = F.trim(F.get(fields, 1))
    line_metadata = archive_df.select(
        "source_file_name",
        "byte_offset",
        F.when(record_type.isin(*_RECORD_TYPES), record_type)
        .otherwise("OTHER")
        .alias("record_type"),
        F.size(fields).alias("field_count"),
    )
    field_count = F.col("field_count")
    layout = (
        F.when(field_count < _STANDARD_FIELDS, "SHORT")
        .when(field_count == _STANDARD_FIELDS, "STANDARD")
        .when(field_count == _FIELDS_WITH_POST_CODE, "WITH_POST_CODE")
        .otherwise("LONG")
    )
    is_first_line = (F.col("line_number") == 1).alias("is_first_line")
    return (
        number_archived_lines(line_metadata)
        .groupBy(
            "source_file_name",
            is_first_line,
            "record_type",
            field_count,
            layout.alias("layout"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_number").alias("first_line_number"),
        )
    )


def document_keys(documents: DataFrame) -> DataFrame:
    """Count occurrences of each key and JSON type in the documents and their transactions."""
    elements = json_value("document", TRANSACTIONS_KEY).try_cast("array<variant>")
    # Prepend the document to its elements so that both levels share a single parse.
    document_and_elements = F.concat(
        F.array("document"), F.coalesce(elements, F.array())
    )
    objects_df = with_parsed_document(
        documents, "raw_payload", exact_numbers=False
    ).select(
        "ingestion_timestamp",
        F.posexplode(document_and_elements).alias("position", "object"),
    )
    key_level = F.when(F.col("position") == 0, "document").otherwise("element")
    key_name = F.col("key_name")
    is_expected = F.when(
        F.col("key_level") == "document",
        key_name.isin(*STANDARD_LAYOUT.document_keys, TRANSACTIONS_KEY),
    ).otherwise(key_name.isin(*STANDARD_LAYOUT.element_keys))
    return (
        explode_children(objects_df, F.col("object"))
        .where(F.col("key").isNotNull())
        .groupBy(
            key_level.alias("key_level"),
            F.col("key").alias("key_name"),
            json_type("value").alias("json_type"),
        )
        .agg(F.count("*").alias("occurrences"), *ingestion_span())
        .withColumn("is_expected", is_expected)
    )


def changed_reloaded_lines(validated_df: DataFrame) -> DataFrame:
    """Return the member lines that differ between loads of the same file.

    Quarantine rows are keyed by file and line, so the result includes every line that can be both
    clean and quarantined. `changed_fields` lists the fields that differ between any two loads.
    Lines added or removed by a reload have `loads < file_loads`. The quarantine reasons come from
    each line's first and last load. Only files loaded more than once are compared.
    """
    load_count = F.count_distinct("ingestion_timestamp").alias("file_loads")
    reloaded_files = materialize_unless_small(
        validated_df.groupBy("source_file_name").agg(load_count).where("file_loads > 1")
    )
    # Wrap each field in a struct so that min and max do not skip nulls.
    fields = {name: F.struct(f"landed.{name}") for name in MEMBER_FEED_FIELDS}
    changed_fields = (
        F.when(F.min(field) != F.max(field), name) for name, field in fields.items()
    )
    return (
        lookup(validated_df, reloaded_files, "source_file_name")
        .groupBy("source_file_name", "source_file_row_number", "file_loads")
        .agg(
            F.count("*").alias("loads"),
            F.count("quarantine_reason").alias("rejected_loads"),
            *ingestion_span(),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.min_by("quarantine_reason", "ingestion_timestamp").alias("reason_before"),
            F.max_by("quarantine_reason", "ingestion_timestamp").alias("reason_after"),
        )
        .where("changed_fields <> '' OR loads < file_loads")
    )
