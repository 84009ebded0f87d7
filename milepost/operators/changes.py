"""Change detection between two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"


def join_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join two snapshots into the key plus `before` and `after` row structs.

    A struct is null if the key is absent on that side. Only the columns of `after` are compared.
    The key must be unique and non-null.
    """

    def prefix_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *(F.col(name).alias(f"{side}_{name}") for name in after.columns)
        )

    def build_row_struct(side: str) -> Column:
        row_struct = F.struct(
            *(F.col(f"{side}_{name}").alias(name) for name in after.columns)
        )
        return F.when(F.isnotnull(f"{side}_{key[0]}"), row_struct).alias(side)

    # Building the structs before the join would duplicate the key and prevent column pruning.
    join_condition = [F.col(f"before_{name}") == F.col(f"after_{name}") for name in key]
    joined_df = prefix_columns(before, "before").join(
        prefix_columns(after, "after"), join_condition, "full"
    )
    coalesced_keys = (
        F.coalesce(f"before_{name}", f"after_{name}").alias(name) for name in key
    )
    return joined_df.select(
        *coalesced_keys, build_row_struct("before"), build_row_struct("after")
    )


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes from `before` to `after`, labelled in `action`.

    Deletes contain the old values; inserts and updates contain the new values.
    """
    old, new = F.col("before"), F.col("after")
    action = F.when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    return (
        join_snapshots(before, after, key)
        .where(~old.eqNullSafe(new))
        .select(action.alias("action"), F.coalesce(new, old).alias("row"))
        .select("action", "row.*")
    )


def signed_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with `sign` as the `after` count minus the `before` count."""
    return net_changes(
        before.withColumn("sign", F.lit(-1)).unionByName(
            after.withColumn("sign", F.lit(1))
        )
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Sum `sign` over identical rows and drop those with a net change of zero."""
    value_cols = [column for column in changes.columns if column != "sign"]
    return (
        changes.groupBy(value_cols).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    )


def added_rows(changes: DataFrame) -> DataFrame:
    """Return the rows with a positive `sign`, dropping that column."""
    return changes.where("sign > 0").drop("sign")
