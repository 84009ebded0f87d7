"""Read source text files as numbered lines.

A delivery is a plain or compressed file anywhere under the inbox directory, identified by its
relative path. Names starting with `_` or `.` are ignored, so a sender can upload under such a
name and rename the file when it is complete.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.text import percent_decode
from milepost.operators.skew import lookup
from milepost.operators.timelines import Timeline, row_count
from milepost.storage.files import Folder, input_files
from milepost.storage.scratch import materialize

# Split on LF only. By default, a carriage return inside a value would also end the line.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
# By default, a file stream silently skips files a week older than the newest one it has seen.
STREAM_READ_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "365000d"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp_ltz, length long, content binary"
)
# Spark's placeholder for an empty value in a partition directory name.
_EMPTY_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ARCHIVE_CHUNK_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Inbox:
    """The landing directory for one feed's files.

    Attributes:
        receipts: Arrival times (`arrived_at`) recorded by the transfer service, keyed by
            `source_file_name` or by `source_file_name` and `line_number`. Lines without a receipt
            fall back to the file's modification time.
        in_parts: Enable multipart deliveries for senders that write in parallel. Each delivery
            is a `file=<name>` directory of part files, ordered by name.
    """

    folder: str
    receipts: DataFrame | None = None
    in_parts: bool = False

    def list_files(self, spark: SparkSession) -> DataFrame:
        """List `path` and `source_file_name` of all files, including empty ones, without a scan."""
        return self.named(
            input_files(spark.read.options(**_TEXT_OPTIONS).text(self.folder))
        )

    def empty_deliveries(self, spark: SparkSession) -> DataFrame:
        """List `path` and `source_file_name` of zero-byte deliveries, which streams never emit."""
        all_files_df = self.list_files(spark)
        non_empty_df = spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        return all_files_df.join(
            self.named(_paths(non_empty_df)), "source_file_name", "anti"
        )

    def named(self, files_df: DataFrame) -> DataFrame:
        """Add `source_file_name`, the delivery name derived from `path`."""
        return files_df.withColumn(
            "source_file_name", self._delivery_name(files_df.sparkSession)
        )

    def read(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read lines and file metadata from the given paths, as returned by `list_files`."""
        reader = spark.read.options(**_TEXT_OPTIONS, ignoreCorruptFiles=False)
        return _lines_with_file_metadata(
            reader.text([_escape_glob_path(path) for path in paths])
        )

    def watch(self, spark: SparkSession, **rate_limits: int) -> DataFrame:
        """Stream the `path` of each new file. A delivery is never split across micro-batches."""
        if self.in_parts and rate_limits:
            raise ValueError(
                "A limit on the batch size could separate the parts of a delivery."
            )
        reader = spark.readStream.options(**STREAM_READ_OPTIONS, **rate_limits)
        return _paths(reader.load(self.folder, "binaryFile", _BINARY_FILE_SCHEMA))

    def number_lines(
        self, lines_df: DataFrame, exclude_df: DataFrame | None = None
    ) -> DataFrame:
        """Add `source_file_name`, `line_number` and `arrived_at` to lines from `with_read_order`.

        To avoid shuffling the lines, they are counted per block (input split), and a running sum
        over a file's blocks gives each block's line number offset. Both passes must see the same
        blocks, so `lines_df` must be cached.

        Args:
            exclude_df: Deliveries to exclude, keyed by `source_file_name`.
        """
        block_keys = ["path", "block_start"]
        file_window = Window.partitionBy("source_file_name").orderBy(
            F.length("path"), *block_keys
        )
        offsets_df = (
            lines_df.groupBy(*block_keys)
            .agg(F.count("*").alias("lines"), F.max("read_order").alias("last_read"))
            .withColumn("source_file_name", self._delivery_name(lines_df.sparkSession))
            .withColumn("shift", F.sum("lines").over(file_window) - F.col("last_read"))
            .select(*block_keys, "source_file_name", "shift")
        )
        if exclude_df is not None:
            offsets_df = offsets_df.join(exclude_df, "source_file_name", "anti")
        numbered_df = lookup(lines_df, materialize(offsets_df), block_keys).withColumn(
            "line_number", F.col("read_order") + F.col("shift")
        )
        return self._with_arrival(numbered_df).drop(
            *block_keys, "read_order", "shift", "modified_at"
        )

    def _with_arrival(self, lines_df: DataFrame) -> DataFrame:
        if self.receipts is None:
            return lines_df.withColumn("arrived_at", F.col("modified_at"))
        join_keys = [
            column for column in self.receipts.columns if column != "arrived_at"
        ]
        return lookup(lines_df, self.receipts, join_keys, "left").withColumn(
            "arrived_at", F.coalesce("arrived_at", "modified_at")
        )

    def _delivery_name(self, spark: SparkSession) -> Column:
        depth = Folder(spark, self.folder).depth()
        prefix_pattern = rf"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/"
        relative_path = percent_decode(F.regexp_replace("path", prefix_pattern, ""))
        if not self.in_parts:
            return relative_path
        name = F.regexp_extract(relative_path, "(^|/)file=([^/]+)/[^/]+$", 2)
        return F.when(name == _EMPTY_PARTITION_VALUE, "").otherwise(
            percent_decode(name)
        )


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add `read_order`, an increasing ID that is consecutive within each input split."""
    return lines_df.withColumn("read_order", F.monotonically_increasing_id())


def number_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Add a per-file `line_number` to lines in an archive table, ordered by `byte_offset`."""
    chunk_id = F.floor(F.col("byte_offset") / _ARCHIVE_CHUNK_BYTES)
    timeline = Timeline(archive_df, "source_file_name", "byte_offset", chunk_id)
    numbered_df = timeline.look_back("line_number", row_count()).rows
    return numbered_df.withColumn("line_number", F.col("line_number") + 1)


def _paths(files_df: DataFrame) -> DataFrame:
    return files_df.select(F.col("_metadata.file_path").alias("path"))


def _lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    line = F.make_valid_utf8("value")
    return text_df.select(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
    )


def _escape_glob_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so the reader treats it as a literal path."""
    return unquote(uri).translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
