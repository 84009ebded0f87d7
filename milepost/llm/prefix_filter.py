"""Cross-cluster candidate generation for a Jaccard similarity join, with no false negatives.

Three exact filters prune most pairs that fall below the threshold:

* Prefix filter: similar sets must share one of their rarest elements (`units`). Elements found in
  only one cluster rank as rarest and match nothing, so most texts that merely share a passage are
  pruned before pairing.
* Positional length filter: from that element on, both sets must have enough elements left to
  reach the threshold.
* Bitmap filter: the Hamming distance between the sets' XOR bitmaps must not exceed the number of
  elements in which the sets may differ.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008),
and Sandes, Teodoro and Melo, "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise
Operations" (2017).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.skew import lookup
from milepost.storage.scratch import materialize

# Sets that share an element are joined in tiles of about this many sets per side.
_TILE_SIZE = 256
_BITMAP_WORDS = 32
# Absorbs floating-point error in products that are mathematically whole numbers.
ROUNDING_TOLERANCE = 1e-6


def find_cross_cluster_candidates(
    shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Pair rows of `node`, `root` and `units`; a pair may come more than once.

    Returns nodes `a` and `b`, and `distance`: a lower bound on the share of their units that they
    do not have in common. Under each unit, the sets of its largest class are only ever `b`, so a
    huge class is not paired with itself.
    """
    elements = shingle_sets.withColumn("size", F.size("units")).withColumn(
        "unit", F.explode("units")
    )
    elements = elements.select("node", "root", "size", "unit")
    postings = _apply_length_filter(
        materialize(_build_prefix_postings(elements, threshold)), threshold
    )
    postings = materialize(postings.join(_build_bitmaps(elements), ["node", "size"]))
    tile_grids = materialize(
        postings.groupBy("unit", "root")
        .count()
        .groupBy("unit")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(F.sum("count") / _TILE_SIZE).alias("columns"),
            F.ceil((F.sum("count") - F.max("count")) / _TILE_SIZE).alias("rows"),
        )
        .where(F.col("rows") > 0)
    )
    postings = lookup(postings, tile_grids, "unit")
    smaller_cluster_postings = postings.where(F.col("root") != F.col("largest"))
    a = smaller_cluster_postings.withColumns(
        {"row": _assign_tile("rows"), "column": _explode_tiles("columns")}
    ).alias("a")
    b = postings.withColumns(
        {"row": _explode_tiles("rows"), "column": _assign_tile("columns")}
    ).alias("b")

    hamming_sql = " + ".join(
        f"bit_count(a.bitmap[{n}] ^ b.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    return (
        a.join(b, ["unit", "row", "column"])
        .where(
            "(b.root = b.largest OR a.root < b.root) AND a.size <= b.room AND b.size <= a.room"
        )
        .selectExpr(
            "a.node AS a",
            "b.node AS b",
            f"({hamming_sql}) / (a.size + b.size) AS distance",
        )
        .where(
            F.col("distance") <= (1 - threshold) / (1 + threshold) + ROUNDING_TOLERANCE
        )
    )


def _build_prefix_postings(elements: DataFrame, threshold: float) -> DataFrame:
    """Return postings for each set's rarest-first prefix, with the count `remaining` from each."""
    cross_cluster_freqs = materialize(
        elements.groupBy("unit")
        .agg(
            F.count("*").alias("holders"),
            (F.min("root") != F.max("root")).alias("is_shared"),
        )
        .where("is_shared")
        .select("unit", "holders")
    )
    sorted_by_freq = (
        lookup(elements, cross_cluster_freqs, "unit")
        .groupBy("node", "root", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "unit")))["unit"].alias(
                "units"
            )
        )
    )
    return (
        sorted_by_freq.select("*", F.size("units").alias("shared"))
        .select(
            "node",
            "root",
            "size",
            "shared",
            F.posexplode("units").alias("place", "unit"),
        )
        .selectExpr("unit", "node", "root", "size", "shared - place AS remaining")
        .where(F.col("remaining") >= F.col("size") * threshold - ROUNDING_TOLERANCE)
    )


def _apply_length_filter(postings: DataFrame, threshold: float) -> DataFrame:
    """Add `room`, the maximum size of a matching set, and drop postings that cannot match."""
    max_match_size = (
        F.col("remaining") * ((1 + threshold) / threshold)
        - F.col("size")
        + ROUNDING_TOLERANCE
    )
    postings = postings.withColumn("room", max_match_size).drop("remaining")
    size_bounds = postings.groupBy("unit").agg(
        F.min("size").alias("least"), F.max("room").alias("most")
    )
    postings_with_bounds = lookup(
        postings, materialize(size_bounds.where("least <= most")), "unit"
    )
    return postings_with_bounds.where("least <= room AND size <= most").drop(
        "least", "most"
    )


def _build_bitmaps(elements: DataFrame) -> DataFrame:
    """Build an XOR `bitmap` for each set, in which every element toggles one bit."""
    element_bits = elements.selectExpr(
        "*",
        f"pmod(unit >> 6, {_BITMAP_WORDS}) AS word",
        "shiftleft(1L, int(unit & 63)) AS bit",
    )
    words_sql = ", ".join(
        f"bit_xor(if(word = {n}, bit, 0))" for n in range(_BITMAP_WORDS)
    )
    return element_bits.groupBy("node", "size").agg(
        F.expr(f"array({words_sql})").alias("bitmap")
    )


def _assign_tile(num_tiles_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(num_tiles_col))


def _explode_tiles(num_tiles_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(num_tiles_col) - 1))
