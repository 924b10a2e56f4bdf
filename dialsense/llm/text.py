"""What the text operators share: tables, words and running sums in a row.

A word is a run of characters other than space and the ASCII controls from
tab to carriage return, whatever the language.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Settings by which Spark bounds the rows and bytes that a Python worker gets at once.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000, size: int = 2 << 20) -> Iterator[None]:
    """What runs meanwhile hands a Python worker at most `rows` texts or about `size` bytes at once.

    Long texts fill the memory beside the heap long before there are many of them.
    """
    before = {name: spark.conf.get(name) for name in (BATCH_ROWS, BATCH_BYTES)}
    for name, most in ((BATCH_ROWS, rows), (BATCH_BYTES, size)):
        now = int(before[name].removesuffix("b"))
        spark.conf.set(name, min(now, most) if now > 0 else most)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def words(text: Column) -> Column:
    """All words of a text in order; none for a null text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)),
                      F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words: word starts, counted without building the words."""
    starts = F.regexp_replace(text, WORD, "\u0001")
    blanks = F.regexp_replace(text, WORD, "")
    return F.coalesce(F.length(starts) - F.length(blanks), F.lit(0)).cast("long")


def running_sums(values: Column, block: int = 256) -> Column:
    """Inclusive prefix sums of an array<bigint>, as an array of the same length.

    The array is summed in blocks, and the blocks are then shifted by what
    comes before them, so a million elements take no quadratic copying.
    """
    empty = F.array().cast("array<bigint>")

    def within(part: Column) -> Column:
        return F.aggregate(
            part, F.struct(F.lit(0).cast("long").alias("total"), empty.alias("sums")),
            lambda acc, x: F.struct(
                (acc.total + x).alias("total"),
                F.concat(acc.sums, F.array(acc.total + x)).alias("sums")),
            lambda acc: acc.sums)

    n_blocks = F.ceil(F.size(values) / F.lit(block)).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(1), F.greatest(n_blocks, F.lit(1))),
        lambda b: within(F.slice(values, (b - 1) * block + 1, F.lit(block))))
    return F.aggregate(
        blocks, F.struct(F.lit(0).cast("long").alias("total"),
                         F.array().cast("array<array<bigint>>").alias("parts")),
        lambda acc, part: F.struct(
            (acc.total + F.coalesce(F.try_element_at(part, F.lit(-1)), F.lit(0))).alias("total"),
            F.concat(acc.parts, F.array(F.transform(part, lambda v: v + acc.total))).alias("parts")),
        lambda acc: F.flatten(acc.parts))
