"""Mix sources to target weights along a curriculum.

Every source has a target number of words to take, given by its weight and at
most twice its size. Its weight may change during training; integrated over
the run, the schedule says how many of the source's words are due by any time.
The documents of a source stand in a fixed random order, and each starts at
the running total of the words before it. Inverting the integrated schedule at
that total gives the time at which the document is due, its training position,
and sorting all documents by position yields the training order.

A source is read from its start again once it is used up. Documents stay whole:
the one in which the target falls is taken or left, whichever brings the words
taken nearer to the target.

Documents without a word (null, empty or blank text) are taken zero times.
Null sources form one source of their own, last in the order. Documents of one
source with the same doc_id and text are placed in turn. Reruns agree. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dialsense.llm.text import read_table, word_count

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (5, 2, 1)
#: Change of each weight over the run: a source starts at (1 + ramp) times its
#: mean weight and ends at (1 - ramp) times it. Heavy sources come early.
RAMPS = (0.5, 0.0, -0.5)
MIX_PERCENT = 150
MOST_PASSES = 2
#: Running totals of a source are taken in this many hash ranges in parallel.
RANGES = 4096


def _nth(values: tuple, index: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), F.pmod(index, F.lit(len(values))))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per row (source_key, source_size): ramp and target of the source.

    Targets are the weight's share of the mix, cut at MOST_PASSES times the
    source's size; what is cut is shared among the others by weight. Sorted by
    cap per weight, the common share per unit of weight is the largest quotient
    of what the capped sources leave and the weight of the rest.
    """
    ranked = sizes.select(
        "source_key", "source_size",
        (F.row_number().over(W.orderBy(F.col("source_key") == "", "source_key")) - 1).alias("nth"),
        (F.sum("source_size").over(W.partitionBy()) * MIX_PERCENT / 100).alias("mix"))
    weighed = ranked.select("*", _nth(WEIGHTS, F.col("nth")).alias("weight"),
                            _nth(RAMPS, F.col("nth")).alias("ramp"),
                            (F.col("source_size") * MOST_PASSES).alias("cap"))
    by_cap = W.orderBy(F.col("cap") / F.col("weight"), "nth")
    before = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_cap.rowsBetween(0, W.unboundedFollowing))
    shared = weighed.select("*", ((F.col("mix") - before) / rest).alias("share"))
    return shared.select(
        "source_key", "source_size", "ramp",
        F.least(F.col("cap").cast("double"),
                F.col("weight") * F.max("share").over(W.partitionBy())).alias("target"))


def due_time(share: Column, ramp: Column) -> Column:
    """Time in [0, 1] at which a share of a source's words is due.

    With weight (1 + ramp) at the start falling evenly to (1 - ramp), the share
    due by time t is (1 + ramp) * t - ramp * t * t; this is its inverse.
    """
    b = 1 + ramp
    return 2 * share / (b + F.sqrt(F.greatest(b * b - 4 * ramp * share, F.lit(0.0))))


def plan_mix(docs: DataFrame) -> DataFrame:
    """Columns of `docs` in a struct `doc`, with size, source_size, target,
    taken, and start and ramp, which `due_time` needs."""
    keyed = docs.select(
        F.struct("*").alias("doc"), word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.xxhash64("doc_id", "text").alias("order_key"))
    keyed = keyed.withColumn("range", F.pmod("order_key", F.lit(RANGES)))
    ranges = keyed.groupBy("source_key", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source_key").agg(F.sum("range_size").alias("source_size")))
    earlier = W.partitionBy("source_key").orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = (ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(targets, "source_key").drop("range_size"))
    within = (W.partitionBy("source_key", "range").orderBy("order_key", "doc.doc_id")
              .rowsBetween(W.unboundedPreceding, -1))
    placed = (keyed.join(starts, ["source_key", "range"])
              .withColumn("start", F.col("range_start") + F.coalesce(F.sum("size").over(within), F.lit(0))))
    whole = F.floor("target")
    passes = F.when(F.col("source_size") > 0, F.floor(whole / F.col("source_size"))).otherwise(0)
    rest = whole - passes * F.col("source_size") - F.col("start")
    return placed.select(
        "doc", "size", "source_size", "target", "start", "ramp",
        (F.col("size") * (passes + F.when(2 * rest >= F.col("size"), 1).otherwise(0)))
        .cast("long").alias("taken"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, the words taken
    and its first training position, in training order."""
    position = F.when(F.col("taken") > 0, due_time(F.col("start") / F.col("target"), F.col("ramp")))
    return (plan_mix(docs.select("doc_id", "text", "source"))
            .select(F.col("doc.doc_id").alias("doc_id"), "size", "source_size", "target", "taken",
                    position.alias("position"))
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame) -> DataFrame:
    """The mixed corpus in training order, with the columns of `docs`.

    A document taken twice has two rows.
    """
    passed = plan_mix(docs).where("taken > 0").select("*", F.explode(F.sequence(
        F.lit(1), (F.col("taken") / F.col("size")).cast("int"))).alias("nth"))
    consumed = F.col("start") + (F.col("nth") - 1) * F.col("source_size")
    position = due_time(consumed / F.col("target"), F.col("ramp"))
    return (passed.select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns],
        position.alias("__position"))
        .orderBy("__position").drop("__position"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document goes into the training mix, and when."""
    return mix_report(read_table(spark, source_dir, "documents"))
