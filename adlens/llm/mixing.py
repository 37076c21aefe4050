"""Mixing sources to target weights by systematic sampling.

Each source gets a target in words. Every document of a source is expected
``target / source size`` times in the mix. The expected copies are summed up
along the source, from short documents to long ones, starting at a random
offset, and a document is taken once for each whole number that its share of
the sum crosses. Going by size keeps the words taken close to the target.

A document's place in its source follows from counts per (source, size band,
bucket), so that no task handles a whole source. Null texts have size 0. Null
is a source of its own. Repeated rows are separate documents. The offset and
the order depend on the rows alone, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.columns import word_count

# Sources in order of their names take these weights in turn.
WEIGHTS = (3, 1, 2)
# Words in the mix per word in the input, and the most for any one source.
SHARE = 1.5
MOST = 2.0
# Documents of a source and size band are dealt to this many buckets.
BUCKETS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Add ``target`` to a table of one row per ``source`` with its ``source_size``.

    Sources share ``share`` times all sizes by weight. None gets more than
    ``most`` times its own size; the others share what it can't take. Sorted by
    how soon they fill up, the sources that are full come first, and the rest
    divide what is left by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = reduce(lambda otherwise, i: F.when(rank % len(weights) == i, float(weights[i]))
                    .otherwise(otherwise), range(len(weights)), F.lit(None).cast("double"))
    everything = Window.partitionBy()
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    after = fill.rowsBetween(0, Window.unboundedFollowing)
    return (sizes.withColumn("weight", weight)
            .withColumn("most", F.col("source_size") * most)
            .withColumn("level", (F.sum("source_size").over(everything) * share
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / F.sum("weight").over(after))
            .withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
            .withColumn("level", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most"))
                    .otherwise(F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents.

    ``docs`` has ``doc_id``, ``text`` and ``source``. Columns of ``docs`` that
    have one of the new names are replaced.
    """
    identity = F.xxhash64("doc_id", "text")
    sized = (docs.drop("source_size", "target", "copies")
             .withColumn("size", word_count(F.col("text")))
             .withColumn("_order", identity)
             .withColumn("_band", F.floor(2 * F.log2(F.col("size") + 1.0)))
             .withColumn("_bucket", F.pmod("_order", F.lit(BUCKETS))))
    groups = (sized.groupBy("source", "_band", "_bucket")
              .agg(F.count("*").alias("_rows"), F.sum("size").alias("_size")))
    targets = source_targets(groups.groupBy("source").agg(F.sum("_size").alias("source_size")))
    along = (Window.partitionBy("source").orderBy("_band", "_bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    # A fraction of 20 bits stays exact when a whole number is added to it.
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    places = (groups.withColumn("_before", F.coalesce(F.sum("_rows").over(along), F.lit(0)))
              .join(targets.withColumnRenamed("source", "_named"),
                    F.col("source").eqNullSafe(F.col("_named")))
              .select(F.col("source").alias("_source"), F.col("_band").alias("_in_band"),
                      F.col("_bucket").alias("_in_bucket"), "_before", "source_size", "target",
                      offset.alias("_offset")))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    place = F.col("_before") + F.row_number().over(
        Window.partitionBy("source", "_band", "_bucket").orderBy("size", "_order"))
    crossed = (F.floor(place * rate + F.col("_offset"))
               - F.floor((place - 1) * rate + F.col("_offset")))
    return (sized.join(places, F.col("source").eqNullSafe(F.col("_source"))
                       & (F.col("_band") == F.col("_in_band"))
                       & (F.col("_bucket") == F.col("_in_bucket")))
            .withColumn("copies", crossed)
            .select(*(c for c in docs.columns if c not in ("size", "source_size", "target", "copies")),
                    "size", "source_size", "target", "copies"))


def take(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs`` as they are."""
    # In a struct, no column can clash with those of the mix.
    packed = docs.select(F.struct(*docs.columns).alias("document"), "doc_id", "text", "source")
    return (mix(packed, seed).where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select("document.*"))
