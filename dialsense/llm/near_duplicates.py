"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

A text is the set of its distinct word n-grams. Sets are sorted from rare to
frequent n-grams. Two sets of the wanted similarity share an n-gram within
their first few, so only those prefixes are joined. Pairs are then dropped by
three bounds that never drop a linked pair: the sizes differ too much (length
filter); too few n-grams are left behind the shared one (positional filter);
or hash ranges holding an odd number of n-grams in just one of the sets show
too many differences (suffix filter). What remains is verified once per pair;
texts are fetched only for pairs that also pass the suffix filter with at least
as many hash ranges as the sets have n-grams.

Groups of copies are never expanded into all pairs. Equal sets are joined once.
Within each group of sets sharing a prefix n-gram, all are first compared with
two members: a random one, and the one with the fewest rarer n-grams, as copies
with changes of their own all resemble the text that they were made from. Most
then lie in one connected component, and only pairs that cross components are
compared afterwards, each where its sets first meet, which leaves the components
exactly those of all links.

Null texts and texts without a word have an empty set, link with nothing and
form their own component; so do rows without a doc_id, whose component is null
if they are alone. Rows that share a doc_id are joined each by its own text.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm import rolling
from dialsense.llm.bloom import flag_possible
from dialsense.llm.components import connected_components
from dialsense.llm.text import WORD, read_table, small_batches

#: N-grams whose frequency decides their place; all others count as rare.
FREQUENT = 100_000
#: N-grams counted together before those seen once are let go.
COUNTED = 1_000_000
SKETCH_BITS = 512
#: Recurring n-grams at the start of a prefix by which a pair tells where it meets first.
LEADING = 8


def ngram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams.

    A text of fewer words is one n-gram as a whole. Only A-Z are lower-cased,
    and only ASCII white space parts words.
    """
    hashes = rolling.word_hashes((text or "").encode("utf-8", "surrogatepass").lower())
    if not len(hashes):
        return hashes
    n = min(n, len(hashes))
    grams = np.full(len(hashes) - n + 1, n, "u8")
    for i in range(n):
        grams = (grams ^ hashes[i:i + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(32)
    return np.unique(grams)


def set_id(grams: np.ndarray) -> int:
    """A signed 64-bit name that only equal sets share."""
    return xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def frequent_ngrams(docs: DataFrame, n: int) -> np.ndarray:
    """The most frequent n-grams, from rarest to most frequent, by lossy counting."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def recurring() -> pd.DataFrame:
            grams, counts = np.unique(np.concatenate(held or [np.empty(0, "u8")]), return_counts=True)
            return pd.DataFrame({"gram": grams.view("i8"), "n": counts})[counts > 1]

        for frame in frames:
            for text in frame["text"]:
                held.append(ngram_set(text, n))
                size += len(held[-1])
                if size > COUNTED:
                    yield recurring()
                    held, size = [], 0
        yield recurring()

    top = (docs.select("text").mapInPandas(count, "gram long, n long")
           .groupBy("gram").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "gram").limit(FREQUENT).collect())
    return np.array([r["gram"] for r in reversed(top)], "i8").view("u8")


def parities(grams: np.ndarray) -> bytes:
    """One bit per hash range, set where the range holds an odd number of n-grams.

    There are at least as many ranges as n-grams, a power of two, so the ranges
    of a smaller set are unions of those of a larger one.
    """
    ranges = 1 << max(6, len(grams).bit_length())
    odd = np.bincount((grams & np.uint64(ranges - 1)).astype("i8"), minlength=ranges) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def fewest_differences(one: bytes, two: bytes) -> int:
    """A lower bound of the number of n-grams that only one of two sets has."""
    x, y = np.frombuffer(one, "u1"), np.frombuffer(two, "u1")
    width = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(v.reshape(-1, width)) for v in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def describe_sets(docs: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(doc_id, text_id, set_id, size, sketch, parities, prefix) per row of `docs`."""
    by_value = np.argsort(frequent)
    ordered = frequent[by_value]

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                grams = ngram_set(text, n)
                at = np.minimum(np.searchsorted(ordered, grams), max(len(ordered) - 1, 0))
                common = ordered[at] == grams if len(ordered) else np.zeros(len(grams), bool)
                rare_first = np.concatenate([grams[~common], frequent[np.sort(by_value[at[common]])]])
                prefix = rare_first[:len(grams) + 1 - -(-percent * len(grams) // 100)]
                odd = np.bincount((grams >> np.uint64(55)).astype("i8"), minlength=SKETCH_BITS) & 1
                rows.append((set_id(grams), len(grams),
                             np.packbits(odd.astype(bool)).view("<i8"), parities(grams), prefix.view("i8")))
            yield pd.DataFrame(rows, columns=["set_id", "size", "sketch", "parities", "prefix"]).assign(
                doc_id=frame["doc_id"].astype("Int64"), text_id=frame["text_id"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).mapInPandas(
        describe, "set_id long, size long, sketch array<long>, parities binary, prefix array<long>, "
                  "doc_id long, text_id long")


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether two postings (structs a and b) of one n-gram pass all three filters."""
    x, y = F.col(a), F.col(b)
    sizes = x["size"] + y["size"]
    length = 100 * F.least(x["size"], y["size"]) >= percent * F.greatest(x["size"], y["size"])
    shared = (F.least(x["at"], y["at"]) + F.least(x["size"] - x["at"], y["size"] - y["at"]))
    position = (100 + percent) * shared >= percent * sizes
    apart = sum((F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i])) for i in range(SKETCH_BITS // 64)),
                F.lit(0))
    return length & position & ((100 + percent) * apart <= (100 - percent) * sizes)


def meets_first(gram: str, a: str, b: str) -> Column:
    """Whether two sets' leading n-grams (columns a and b) share none before this one.

    All prefixes are in one order, so two sets share the same first n-gram seen
    from either; a pair is then taken there and not once per shared n-gram.
    """
    common = F.array_intersect(a, b)
    return (F.size(common) == 0) | (F.get(common, F.lit(0)) == F.col(gram))


def close_enough(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose parities leave room for a link."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            apart = np.array([fewest_differences(*p) for p in zip(frame["parities_a"], frame["parities_b"])], "i8")
            yield frame.loc[(100 + percent) * apart <= (100 - percent) * frame["sizes"], ["a", "b"]]

    rows = pairs
    for side in ("a", "b"):
        rows = rows.join(members.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"),
                                        F.col("parities").alias(f"parities_{side}")), side)
    return rows.select("a", "b", (F.col("size_a") + F.col("size_b")).alias("sizes"),
                       "parities_a", "parities_b").mapInPandas(compare, "a long, b long")


def verify(pairs: DataFrame, members: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets are similar enough.

    Sets are built again from the texts, which take less room on the way than
    sets do. `members` names one row of `docs` per set by `row_id`; a Bloom
    filter keeps most of the other texts from being shuffled.
    """

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams_of = lru_cache(16)(lambda text: ngram_set(text, n))
        for frame in frames:
            similar = []
            for one, two in zip(frame["text_a"], frame["text_b"]):
                x, y = grams_of(one), grams_of(two)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield frame.loc[similar, ["a", "b"]]

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    keyed = docs.select(F.xxhash64("doc_id", F.xxhash64("text")).alias("row_id"), "text")
    texts = (flag_possible(keyed, F.col("row_id"), members.join(wanted, "set_id").select("row_id"))
             .where("possible").select("row_id", "text").repartition("row_id"))
    rows = pairs
    for side in ("a", "b"):
        rows = rows.join(members.select(F.col("set_id").alias(side), F.col("row_id").alias(f"row_{side}")), side)
    for side in ("a", "b"):
        rows = rows.join(texts.select(F.col("row_id").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")),
                         f"row_{side}")
    return rows.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, group_id, text_id) per row of `docs`.

    Texts link when their sets of n-grams share at least `percent` per cent of
    their union. component_id is the smallest doc_id reachable by links;
    group_id tells groups apart even where no doc_id is known, and is null for
    texts without a word. text_id is a hash of the text.
    """
    ship_with_udfs(rolling.__name__)
    ship_with_udfs(__name__)
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    with small_batches(spark):
        frequent = frequent_ngrams(docs, n)
    described = stored(describe_sets(docs, n, percent, frequent), "described")
    filled = described.where("size > 0")
    prefixes = filled.groupBy("set_id").agg(
        F.first("size").alias("size"), F.first("prefix").alias("prefix")).select(
        "set_id", "size", F.posexplode("prefix").alias("at", "gram"))
    shared = prefixes.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    recurring = prefixes.join(shared.hint("shuffle_hash"), "gram")
    members = filled.groupBy("set_id").agg(
        F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.first("parities").alias("parities"),
        F.min(F.xxhash64("doc_id", "text_id")).alias("row_id"))
    postings = stored(recurring.join(members.select("set_id", "sketch"), "set_id").select(
        "gram", F.struct("set_id", "size", "at", "sketch").alias("posting")), "postings")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        close = stored(close_enough(pairs, members, percent), f"{name}-close")
        return stored(verify(close, members.select("set_id", "row_id"), docs, n, percent), f"{name}-links")

    def pair(a: str, b: str) -> list[Column]:
        x, y = F.col(f"{a}.set_id"), F.col(f"{b}.set_id")
        return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]

    # First, every set against a random and the least changed set of each n-gram it shares.
    random_member = F.min_by("posting", F.xxhash64("gram", "posting.set_id"))
    least_changed = F.min_by("posting", F.struct("posting.at", F.xxhash64("posting.set_id")))
    hubs = postings.groupBy("gram").agg(F.array(random_member, least_changed).alias("hubs")).select(
        "gram", F.explode(F.array_distinct("hubs")).alias("hub"))
    tried = stored(postings.join(hubs, "gram")
                   .where((F.col("posting.set_id") != F.col("hub.set_id")) & may_link("posting", "hub", percent))
                   .select(*pair("posting", "hub")).distinct(), "tried")
    links = linked(tried, "tried")

    # Then the pairs that cross components: those outside the component of a
    # random member against all others of the n-gram.
    components = connected_components(links).select(F.col("node").alias("set_id"), "component")
    keyed = postings.withColumn("set_id", F.col("posting.set_id"))
    leading = keyed.groupBy("set_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("posting.at", "gram"))), 1, LEADING)["gram"].alias("leading"))
    placed = (keyed.join(components, "set_id", "left").join(leading, "set_id")
              .select("gram", "posting", "leading", F.coalesce("component", "set_id").alias("component")))
    main = (placed.groupBy("gram")
            .agg(F.min_by("component", F.xxhash64("gram", "posting.set_id")).alias("main"),
                 F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low != high").select("gram", "main"))
    split = stored(placed.join(main, "gram"), "split")
    outside = split.where("component != main").select(
        "gram", F.col("posting").alias("other"), F.col("leading").alias("other_leading"),
        F.col("component").alias("other_component"))
    crossing = (outside.join(split, "gram")
                .where((F.col("component") != F.col("other_component"))
                       & ((F.col("component") == F.col("main"))
                          | (F.col("posting.set_id") < F.col("other.set_id")))
                       & may_link("posting", "other", percent) & meets_first("gram", "leading", "other_leading"))
                .select(*pair("posting", "other")).distinct())
    crossed = linked(stored(crossing.join(tried, ["a", "b"], "left_anti"), "crossing"), "crossing")

    final = connected_components(links.unionByName(crossed)).select(
        F.col("node").alias("set_id"), F.col("component"))
    grouped = (filled.groupBy("set_id").agg(F.min("doc_id").alias("lowest")).join(final, "set_id", "left")
               .withColumn("component", F.coalesce("component", "set_id")))
    lowest = grouped.groupBy("component").agg(F.min("lowest").alias("component_id"))
    by_set = grouped.join(lowest, "component").select(
        "set_id", "component_id", F.col("component").alias("group_id"))
    columns = ["doc_id", F.col("size").alias("n_shingles"), "component_id", "group_id", "text_id"]
    alone = described.where("size = 0").withColumn("component_id", F.col("doc_id")).withColumn(
        "group_id", F.lit(None).cast("long"))
    return filled.join(by_set, "set_id").select(columns).unionByName(alone.select(columns))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document per group of near duplicates: the smallest doc_id.

    Of rows that repeat both doc_id and text one stays. Texts without a word
    belong to no group and are all kept.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id")).alias("first")
    kept = near_duplicates(docs).where("n_shingles > 0").groupBy("group_id").agg(first).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_id").alias("kept_text"))
    wordless = ~F.coalesce(F.col("text"), F.lit("")).rlike(WORD)
    rest = docs.where(~wordless).select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_id"))
    one = (rest.join(kept.hint("shuffle_hash"), (F.col("text_id") == F.col("kept_text"))
                     & F.col("doc.doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
           .withColumn("doc_id", F.col("doc.doc_id")).dropDuplicates(["text_id", "doc_id"]))
    return one.select("doc.*").unionByName(docs.where(wordless))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near duplicates: 85 per cent of four-word n-grams in common."""
    return near_duplicates(read_table(spark, source_dir, "documents"), n=4, percent=85)
