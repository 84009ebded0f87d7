"""Reader for the mapping from member feed country spellings to canonical countries."""

from pyspark.sql import DataFrame, SparkSession

from milepost.storage import tables

# RFC 4180 with a header row. Leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_mapping_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV as strings to keep leading zeros (`036`). Fail on an invalid header or row."""
    return (
        spark.read.schema(tables.COUNTRY_MAPPING.schema)
        .options(**CSV_DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
        .fillna("")
    )
