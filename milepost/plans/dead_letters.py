"""Quarantine row formatting shared by both feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.storage.declaration import Table


def to_quarantine_rows(validated_df: DataFrame, table: Table) -> DataFrame:
    """Project rejected rows onto a quarantine table's schema, keeping the raw feed values.

    Correcting a row requires the original value rather than the null from a failed parse.
    """
    feed_fields = validated_df.schema["landed"].dataType.names

    def resolve_column(column: str) -> Column:
        field = column.removesuffix("_raw")
        return F.col(f"landed.{field}" if field in feed_fields else column).alias(
            column
        )

    rejected_df = validated_df.where(F.col("quarantine_reason").isNotNull())
    return rejected_df.select(*map(resolve_column, table.columns))
