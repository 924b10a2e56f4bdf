"""Small documents that the tests share; all texts, names and keys are made up."""

from __future__ import annotations

import os
import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeioulnrst") for _ in range(r.randint(2, 8))) for _ in range(n))


def made_up_rows() -> list[tuple]:
    """Nulls, blanks, copies, near copies, repeated rows and ids, and a long text."""
    base = prose(1, 120)
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), base.upper(), prose(2, 300) + "\n" + base, prose(3, 30),
             None, "", " \n\t", "one", "one two", "a b c d", "été Ünï 中文 字\u00a0x \U0001f600 y",
             "ha " * 200, prose(4, 20_000), "### *** $$$ " * 30, "12345 678 !!"]
    rows = [(i, t, ("en", "xx", None)[i % 3], ("a", "b", None, "c")[i % 4], None) for i, t in enumerate(texts)]
    return rows + [rows[0], (5, prose(5, 60), "en", "a", 1), (None, prose(6, 60), None, None, None),
                   (None, None, None, None, None)]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """The rows as documents, with extra columns whose names operators use inside."""
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'kept' AS size", "1 AS seed", "2 AS text_id", "3 AS doc", "4 AS score")


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, "documents.parquet"))


def as_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)
