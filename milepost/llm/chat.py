"""Format conversations with any chat template and locate the spans used for training loss."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm import chat_markup
from milepost.llm.tasks import map_batches, sanitize_text
from milepost.llm.turn_spans import Template, locate_turns
from milepost.operators.ranking import add_global_row_number
from milepost.operators.skew import lookup
from milepost.storage.scratch import materialize

_BATCH_ROWS = 64
_RENDERING_SCHEMA = """conv_id long, part long, version int, rewrites_history boolean, text string,
    turns array<struct<position: int, role: string, start: long, stop: long,
        content_start: long, content_stop: long>>"""
_AUDIT_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


def format_conversations(
    turns_df: DataFrame,
    template: Template = chat_markup.render,
    loss_roles: Collection[str] = ("assistant",),
    part_turns: int = 128,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as training texts.

    Conversations longer than `part_turns` turns are split into consecutive parts, each rendered
    as a separate chat. This bounds task memory and the quadratic cost of rendering prefixes.

    Returns `conv_id`, `part`, `version`, `rewrites_history`, `text`, `turns` (offsets of each turn
    and its content) and `loss_spans` (`[start, stop)` content offsets for `loss_roles`). Offsets
    are in code points. Each part yields one row (version 0), plus one per history rewrite.

    A null text or role becomes an empty string. Null turn numbers sort last, with ties broken by
    role and text. Duplicate rows are kept as separate turns. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("content"),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("unnumbered", "turn", "role", "content"))
    )
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    parts_df = (
        _with_parts(normalized_df, part_turns)
        .groupBy("conv_id", "part")
        .agg(messages.alias("messages"))
    )
    rendered_df = map_batches(
        parts_df,
        lambda batches: _iter_column_batches(_render_partition(template, batches)),
        _RENDERING_SCHEMA,
    )
    loss_turns = F.filter("turns", lambda turn: turn["role"].isin(list(loss_roles)))
    return rendered_df.withColumn("loss_spans", F.transform(loss_turns, _content_span))


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse the default template's output and hash each conversation's turns and loss text.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role and text, both terminated
    by a newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and
    `formatted_chars`. Hashing is sequential, so a conversation's parts stream through one task.
    """
    sorted_df = (
        formatted_df.select("conv_id", "part", "text", "loss_spans")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return map_batches(
        sorted_df,
        lambda batches: _iter_column_batches(_audit_partition(batches)),
        _AUDIT_SCHEMA,
    )


def _with_parts(df: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's `part`. Only long conversations are numbered, using a distributed sort."""
    df = df.withColumn("key", F.struct("conv_id"))
    long_convs_df = materialize(
        df.groupBy("key").count().where(F.col("count") > part_turns)
    )
    if long_convs_df.isEmpty():
        return df.withColumn("part", F.lit(0))
    sort_columns = ["conv_id", "unnumbered", "turn", "role", "content"]
    numbered_df = add_global_row_number(
        lookup(df, long_convs_df, "key", "semi"), sort_columns, "number"
    )
    offsets_df = materialize(
        numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    )
    part = F.floor((F.col("number") - F.col("first")) / part_turns)
    split_df = lookup(numbered_df, offsets_df, "key").select(
        *df.columns, part.alias("part")
    )
    return (
        lookup(df, long_convs_df, "key", "anti")
        .withColumn("part", F.lit(0))
        .unionByName(split_df)
    )


def _content_span(turn: Column) -> Column:
    return F.struct(
        turn["content_start"].alias("start"), turn["content_stop"].alias("stop")
    )


def _render_partition(template: Template, batches) -> Iterator[tuple]:
    for row in _iter_rows(batches):
        renderings = list(locate_turns(template, row["messages"]))
        for version, (text, turns) in enumerate(renderings):
            yield row["conv_id"], row["part"], version, len(renderings) > 1, text, turns


def _audit_partition(batches) -> Iterator[tuple]:
    for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            text = part["text"]
            formatted_chars += len(text)
            for role, content in chat_markup.parse(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in part["loss_spans"]:
                content = chat_markup.unescape(text[span["start"] : span["stop"]])
                loss_hash.update(content.encode())
                loss_chars += len(content)
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            yield from batch.slice(offset, _BATCH_ROWS).to_pylist()


def _iter_column_batches(rows: Iterator[tuple]) -> Iterator[list]:
    while batch := list(islice(rows, _BATCH_ROWS)):
        yield list(zip(*batch))
