"""Write and read a corpus as packed token files, ordered by document id.

The output folder contains one file per shuffle partition, named to sort in document order, and a
Parquet manifest of their segments. Each task writes a temporary file and renames it when complete,
and retries write identical bytes. Spark commits the manifest last, so readers never see a partial
corpus or an orphaned file from a failed task.
"""

from functools import partial
from itertools import groupby
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import to_binary_array, to_list_array
from milepost.llm.tasks import MEGABYTE, map_batches, split_text_batches, sanitize_text
from milepost.llm.token_format import TokenSegment
from milepost.llm.word_bpe import text_encoder
from milepost.sizing import shuffle_partitions
from milepost.storage.files import Folder

_MANIFEST_FILE = "manifest.parquet"
_MANIFEST_SCHEMA = "name string, offset long, size long, start_in_file long, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    segment_bytes: int = 4 * MEGABYTE,
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the token ids by ascending `doc_id`.

    Null text is treated as empty and produces only `end_id`. Null document ids sort first. Rows
    with duplicate ids are all written, ordered by text hash. Other columns are ignored. Empty input
    produces a manifest with no files. The folder must be new or empty, on a file system that the
    executors can access through PyArrow. The tokenizer file is read on the driver.

    Args:
        segment_bytes: Maximum bytes of text per segment, unless a single document is larger.
            Each task needs about 30 times this much memory.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.glob("*"):
        raise FileExistsError(f"{target.path} is not empty.")
    tokenizer = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
        .withColumn("fingerprint", F.xxhash64("text"))
        .repartitionByRange(shuffle_partitions(spark), "doc_id", "fingerprint")
        .sortWithinPartitions("doc_id", "fingerprint")
    )
    write_partition = partial(
        _write_partition, target.path, tokenizer, end_id, segment_bytes
    )
    partitioned_df = sorted_df.select(
        "doc_id", "text", F.spark_partition_id().alias("part")
    )
    map_batches(partitioned_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{target.path}/{_MANIFEST_FILE}"
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    Args:
        packed: Return `ids` as a binary value of little-endian 32-bit integers, not as an array.
    """
    source_path = Folder(spark, folder).path
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        f"{source_path}/{_MANIFEST_FILE}"
    )
    # This unpartitioned window has only one row per file, i.e. per writer task.
    cumulative_tokens = F.sum("in_file").over(Window.orderBy("name"))
    file_offsets_df = (
        manifest_df.groupBy("name")
        .agg(F.sum("n_tokens").alias("in_file"))
        .select("name", (cumulative_tokens - F.col("in_file")).alias("file_start"))
    )
    segments_df = (
        manifest_df.join(file_offsets_df, "name")
        .selectExpr("name", "offset", "size", "file_start + start_in_file AS start")
        .repartition(shuffle_partitions(spark), "name", "offset")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return map_batches(
        segments_df, partial(_read_partition, source_path, packed), schema
    )


def _write_partition(
    folder: str, tokenizer: Broadcast, end_id: int, text_bytes: int, batches
):
    """Write a partition to one token file, yielding a manifest row for each segment."""
    batches = split_text_batches(batches, text_bytes)
    for partition_id, partition_batches in groupby(
        batches, lambda batch: batch["part"][0].as_py()
    ):
        file_system, root = _resolve_filesystem(folder)
        file_system.create_dir(root)
        file_name = f"tokens-{partition_id:06d}.s8b"
        token_offset = 0
        temp_path = f"{root}/.{file_name}.{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            for batch in partition_batches:
                token_ids, doc_offsets = text_encoder(tokenizer.value).encode(
                    batch["text"]
                )
                token_ids = np.insert(
                    token_ids.astype(np.uint64), doc_offsets[1:], end_id
                )
                segment = TokenSegment.pack(
                    batch["doc_id"],
                    token_ids,
                    doc_offsets + np.arange(len(doc_offsets)),
                )
                byte_offset, size = file.tell(), file.write(segment.to_bytes())
                yield [file_name], [byte_offset], [size], [token_offset], [
                    len(batch)
                ], [len(token_ids)]
                token_offset += len(token_ids)
        file_system.move(temp_path, f"{root}/{file_name}")


def _read_partition(folder: str, packed: bool, batches):
    file_system, root = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{entry['name']}") as file:
            segment = TokenSegment.from_bytes(
                file.read_at(entry["size"], entry["offset"])
            )
        token_ids = segment.ids()
        doc_offsets = segment.doc_offsets
        if packed:
            token_ids = to_binary_array(
                pa.array(token_ids).cast(pa.uint32()).to_numpy(), doc_offsets
            )
        else:
            token_ids = to_list_array(token_ids.view(np.int64), doc_offsets)
        yield segment.doc_ids, entry["start"] + doc_offsets[:-1], np.diff(
            doc_offsets
        ), token_ids


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to a PyArrow file system and path, mapping `s3a` to `s3`."""
    scheme, _, path = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
