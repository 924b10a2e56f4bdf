"""Keep good documents by weak supervision over simple rules.

Each rule votes that a text is good (1), bad (-1), or abstains (0). No rule is
trusted outright: expectation-maximisation over how often each combination of
votes occurs in the whole corpus estimates how accurate every rule is, and a
document is kept when the posterior probability that it is good reaches one
half. Two plain limits come first: a text of under 50 words, or with over half
of its words in repeated three-word windows, fails whatever the votes say.

Null and empty texts have no words and fail. Repeated rows are judged alike;
an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.storage import new_work_dir
from dialsense.llm.text import read_table, words

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_sentence_ends", "n_plain_words")


#: A word of letters, with closing punctuation at most.
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]*+(?![^\x20\x09-\x0D])"


def measure_texts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts in MEASURES, computed from each whole text.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included. Windows are
    compared by a 64-bit hash within one text.
    """
    split = docs.select("doc_id", words(F.col("text")).alias("words"),
                        F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"),
                        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(PLAIN_WORD)).alias("n_plain_words"))
    hashed = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.col("n_plain_words").cast("long"),
        F.array_join("words", "").alias("joined"),
        F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.when(F.size("words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))))
        .alias("windows"))
    n_windows = F.size("windows")
    ordered = hashed.select(
        "*", F.when(n_windows > F.size(F.array_distinct("windows")), F.sort_array(F.transform(
            "windows", lambda w, i: F.struct(w.alias("window"), i.alias("at"))))).alias("ordered"))
    again = F.filter("ordered", lambda x, i: (
        (x.window == F.get("ordered", i - 1).window) | (x.window == F.get("ordered", i + 1).window)))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        again, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))))
    chars = F.length("joined")

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace("joined", pattern, ""))

    return ordered.select(
        "doc_id", "n_words", chars.cast("long").alias("word_chars"),
        (chars - without(r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("ordered").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (chars - without(r"[.!?]+")).cast("long").alias("n_sentence_ends"), "n_plain_words")


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rule_votes() -> dict[str, Column]:
    """Votes over the measures: 1 good, -1 bad, 0 no opinion.

    A rule that looks for one fault has no opinion where the fault is missing;
    only signs of ordinary prose speak for a text.
    """
    n, c, no = F.greatest("n_words", F.lit(1)), F.col, F.lit(False)
    return {
        "long_enough": _vote(no, c("n_words") < MIN_WORDS),
        "word_length": _vote(no, (c("word_chars") < 2 * n) | (c("word_chars") > 14 * n)),
        "own_lines": _vote(no, c("n_dup_lines") * 10 > 4 * c("n_lines")),
        "own_phrases": _vote(no, c("n_repeat_words") * 10 > 4 * n),
        "few_symbols": _vote(c("n_symbols") * 50 <= n, c("n_symbols") * 10 > n),
        "plain_words": _vote(c("n_plain_words") * 10 >= 9 * n, c("n_plain_words") * 10 < 8 * n),
        "sentences": _vote((c("n_sentence_ends") * 50 >= n) & (c("n_sentence_ends") * 4 <= n),
                           (c("n_sentence_ends") * 500 < n) | (c("n_sentence_ends") * 2 > n)),
    }


def fit_accuracies(patterns: list[tuple[tuple[int, ...], int]], n_rules: int,
                   rounds: int = 50) -> tuple[float, list[float]]:
    """Share of good texts and each rule's accuracy, from counts of vote patterns.

    Rules are taken as independent given the label and better than chance.
    """
    prior, accuracy = 0.8, [0.8] * n_rules
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        good, right, cast = 0.0, [1.6] * n_rules, [2.0] * n_rules
        for votes, n in patterns:
            p = 1 / (1 + math.exp(-log_odds(votes, prior, accuracy)))
            good += n * p
            for i, v in enumerate(votes):
                if v:
                    right[i] += n * (p if v > 0 else 1 - p)
                    cast[i] += n
        prior = min(max(good / total, 0.01), 0.99)
        accuracy = [min(max(r / c, 0.55), 0.99) for r, c in zip(right, cast)]
    return prior, accuracy


def log_odds(votes: tuple[int, ...], prior: float, accuracy: list[float]) -> float:
    return math.log(prior / (1 - prior)) + sum(
        v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures, base_failed, the posterior `quality` and `kept` per document.

    The measures are written once and read for both the fit and the verdict.
    The fit sees one row per combination of votes, at most 3 ** rules.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "quality-measures")
    measure_texts(docs).write.parquet(path)
    measured = spark.read.parquet(path)
    votes = rule_votes()
    counted = measured.groupBy(*[v.alias(k) for k, v in votes.items()]).count().collect()
    prior, accuracy = fit_accuracies(
        sorted((tuple(row)[:-1], row["count"]) for row in counted), len(votes))
    odds = F.lit(math.log(prior / (1 - prior)))
    for vote, a in zip(votes.values(), accuracy):
        odds = odds + vote * F.lit(math.log(a / (1 - a)))
    quality = 1 / (1 + F.exp(-odds))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return measured.select("doc_id", *MEASURES, failed.alias("base_failed"),
                           quality.alias("quality"), (~failed & (quality >= 0.5)).alias("kept"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the corpus are good enough to train on."""
    return judge_quality(read_table(spark, source_dir, "documents").select("doc_id", "text"))
