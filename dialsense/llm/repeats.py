"""Remove passages that occur more than once in a corpus, byte for byte.

A byte is removed when some string of SPAN bytes covering it also starts
anywhere else, in another text or in the same one. Matches never cross texts.

Every SPAN-byte string is represented by the 25 bytes of lowest rank (a hash)
within it, which equal strings share, so a string whose representative is unique
in the corpus is unique itself. Spark groups the representatives, and the
stretches of text around shared ones are sorted by them and compared: tasks rank
strings of 50, 100 and 200 bytes by pairing the ranks of their halves.

Equal texts are handled once and removed as a whole if they reach SPAN bytes.
Null texts are empty. Repeated rows count as copies of each other. Texts are
told apart by a 64-bit hash. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm import rolling
from dialsense.llm.text import read_table

SEED = 25
SPAN = 200
#: Different places of one representative that are compared in memory; the windows around
#: more varied ones are sorted by Spark one by one. A place takes up to 400 bytes.
MOST_PLACES = 5_000
#: Bytes of stretches that a task compares at a time, which takes about a hundred times the room.
STRETCH_BYTES = 1 << 20
#: Stretches handed on at a time.
STRETCHES = 10_000


def seed_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the SEED bytes that start at each position."""
    sums = rolling.running_hash(data)
    inner = sums[SEED:] - sums[:-SEED]
    return rolling.mixed(inner * rolling.powers(rolling.INVERSE, len(inner)))


def double(ranks: np.ndarray, length: int) -> np.ndarray:
    """Ranks of twice the length: the pair of ranks `length` apart."""
    return rolling.mixed(rolling.mixed(ranks[:-length]) + ranks[length:])


def span_ranks(data: np.ndarray) -> np.ndarray:
    """Rank of the SPAN bytes that start at each position."""
    ranks, length = seed_ranks(data), SEED
    while length < SPAN:
        ranks, length = double(ranks, length), 2 * length
    return ranks


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        values, done = pick(values[:-step], values[step:]), done + step
    return values


def representatives(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest seed rank within each SPAN bytes, and whether each seed is one."""
    width = SPAN - SEED + 1
    lowest = _sliding(np.minimum, seeds, width)
    around = np.pad(lowest, width - 1)
    return lowest, _sliding(np.maximum, around, width) == seeds


def as_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), "u1")


def list_seeds(texts: DataFrame) -> DataFrame:
    """(text_id, seed, places): each text's representatives, and how often it has them."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text_id, text in zip(frame["text_id"], frame["text"]):
                data = as_bytes(text)
                if len(data) >= SPAN:
                    seeds = seed_ranks(data)
                    own, n = np.unique(seeds[representatives(seeds)[1]], return_counts=True)
                    yield pd.DataFrame({"text_id": text_id, "seed": own.view("i8"), "places": n})

    return texts.select("text_id", "text").mapInPandas(find, "text_id long, seed long, places long")


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view("i1"), [0]])))
    return edges[::2], edges[1::2]


def stretches(texts: DataFrame) -> DataFrame:
    """(text_id, seed, start, bytes, many): stretches of text around shared seeds.

    `texts` lists the shared seeds of each text, and which of them have too many
    places (`many`). A stretch holds all SPAN-byte strings in a row with the same
    representative.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text_id, text, shared, many in zip(frame["text_id"], frame["text"], frame["seeds"], frame["many"]):
                data = as_bytes(text)
                lowest = representatives(seed_ranks(data))[0]
                starts = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]]))
                ends = np.append(starts[1:], len(lowest))
                held = np.isin(lowest[starts], np.asarray(shared, "i8").view("u8"))
                starts, ends = starts[held], ends[held]
                frequent = np.isin(lowest[starts], np.asarray(many, "i8").view("u8"))
                raw = data.tobytes()
                for at in range(0, len(starts), STRETCHES):
                    s, e = starts[at:at + STRETCHES], ends[at:at + STRETCHES]
                    yield pd.DataFrame({
                        "text_id": text_id, "seed": lowest[s].view("i8"), "start": s,
                        "bytes": [raw[a:b + SPAN - 1] for a, b in zip(s.tolist(), e.tolist())],
                        "many": frequent[at:at + STRETCHES]})

    return texts.mapInPandas(cut, "text_id long, seed long, start long, bytes binary, many boolean")


MARKS = "text_id long, start long, end long"


def compare_stretches(found: DataFrame) -> DataFrame:
    """(text_id, start, end): bytes of strings that occur twice among the stretches.

    Stretches arrive sorted by seed, and equal strings have equal seeds, so a
    task compares a bounded number of bytes at a time.
    """

    def repeated(held: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(held, ignore_index=True).drop_duplicates(["text_id", "start"])
        sizes = frame["bytes"].map(len).to_numpy()
        ranks = span_ranks(np.frombuffer(b"".join(frame["bytes"]), "u1"))
        first = np.concatenate([[0], np.cumsum(sizes)])
        whole = np.ones(first[-1], bool)
        for back in range(1, SPAN):
            whole[first[1:] - back] = False
        at = np.flatnonzero(whole)
        _, index, n = np.unique(ranks[at], return_inverse=True, return_counts=True)
        twice = np.zeros(first[-1], bool)
        twice[at[n[index] > 1]] = True
        starts, ends = _runs(twice)
        row = np.searchsorted(first, starts, side="right") - 1
        moved = frame["start"].to_numpy()[row] - first[row]
        return pd.DataFrame({"text_id": frame["text_id"].to_numpy()[row],
                             "start": starts + moved, "end": ends + moved + SPAN - 1})

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for frame in frames:
            held.append(frame)
            size += int(frame["bytes"].map(len).sum())
            if size > STRETCH_BYTES:
                frame = pd.concat(held, ignore_index=True)
                last = frame["seed"] == frame["seed"].iloc[-1]
                if not last.all():
                    yield repeated([frame[~last]])
                held, size = [frame[last]], int(frame["bytes"][last].map(len).sum())
        if held:
            yield repeated(held)

    return (found.repartition("seed").sortWithinPartitions("seed").mapInPandas(compare, MARKS))


def places_of(rows: DataFrame, key: str) -> DataFrame:
    """(key, low, high): first and last place of each value; they differ if it occurs twice."""
    place = F.struct("text_id", "start")
    return rows.groupBy(key).agg(F.min(place).alias("low"), F.max(place).alias("high"))


def compare_windows(found: DataFrame) -> DataFrame:
    """As compare_stretches, for seeds with too many places: one row per string."""

    def rank(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text_id, start, raw in zip(frame["text_id"], frame["start"], frame["bytes"]):
                ranks = span_ranks(np.frombuffer(raw, "u1"))
                yield pd.DataFrame({"text_id": text_id, "start": start + np.arange(len(ranks)),
                                    "span": ranks.view("i8")})

    spans = found.mapInPandas(rank, "text_id long, start long, span long")
    twice = places_of(spans, "span").where("low != high")
    return spans.join(twice, "span", "left_semi").select("text_id", "start", (F.col("start") + SPAN).alias("end"))


def compare_all(found: DataFrame, most_places: int) -> DataFrame:
    """(text_id, start, end): bytes of strings that occur twice among all stretches.

    Around a seed with too many places most stretches are copies of each other.
    Those are repeated from end to end, and one of each kind is compared with
    the other kinds, so a passage's copies are never taken apart one by one.
    """
    frequent = found.where("many").withColumn("content", F.xxhash64("bytes"))
    kinds = places_of(frequent, "content")
    copied = frequent.join(kinds.where("low != high"), "content", "left_semi").select(
        "text_id", "start", (F.col("start") + F.length("bytes")).alias("end"))
    one_each = frequent.join(kinds.select("low.*"), ["text_id", "start"], "left_semi").select(
        "text_id", "seed", "start", "bytes")
    varied = one_each.groupBy("seed").agg(F.count("*").alias("n")).where(F.col("n") > most_places)
    few = found.where("NOT many").select(one_each.columns).unionByName(one_each.join(varied, "seed", "left_anti"))
    return (copied.unionByName(compare_stretches(few))
            .unionByName(compare_windows(one_each.join(varied, "seed", "left_semi"))))


def repeated_spans(docs: DataFrame, most_places: int = MOST_PLACES) -> DataFrame:
    """(text_id, whole, marks) for each text with something to remove.

    `whole` says that the text has a copy; `marks` lists repeated (start, end),
    which may overlap. text_id is xxhash64 of the text.
    """
    ship_with_udfs(rolling.__name__)
    ship_with_udfs(__name__)
    path = new_work_dir(docs.sparkSession, "repeated-passages")
    spark = docs.sparkSession
    keyed = docs.where("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    copies = keyed.groupBy("text_id").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    list_seeds(keyed).write.parquet(f"{path}/seeds")
    seeds = spark.read.parquet(f"{path}/seeds")
    shared = (seeds.groupBy("seed")
              .agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"),
                   F.max("places").alias("most"), F.sum("places").alias("places"))
              .where("low != high OR most > 1").select("seed", (F.col("places") > most_places).alias("many")))
    wanted = (seeds.join(shared.hint("shuffle_hash"), "seed").groupBy("text_id")
              .agg(F.collect_set("seed").alias("seeds"), F.collect_set(F.when(F.col("many"), F.col("seed"))).alias("many")))
    one_copy = wanted.join(copies, "text_id").select(F.col("text_id").alias("wanted_id"), "first", "seeds", "many")
    texts = keyed.join(one_copy.hint("shuffle_hash"), (F.col("text_id") == F.col("wanted_id"))
                       & F.col("doc_id").eqNullSafe(F.col("first"))).select("text_id", "text", "seeds", "many")
    stretches(texts).write.parquet(f"{path}/stretches")
    found = spark.read.parquet(f"{path}/stretches")
    marks = compare_all(found, most_places)
    by_text = marks.groupBy("text_id").agg(F.collect_list(F.struct("start", "end")).alias("marks"))
    return (copies.where("n > 1").select("text_id", F.lit(True).alias("whole"))
            .join(by_text, "text_id", "full").select("text_id", F.coalesce("whole", F.lit(False)).alias("whole"), "marks"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of each row of `docs`."""
    marked = repeated_spans(docs).withColumnRenamed("text_id", "marked_id")

    def remove(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, whole, marks in zip(frame["text"], frame["whole"], frame["marks"]):
                data = as_bytes(text)
                gone = np.full(len(data), whole is True and len(data) >= SPAN)
                for mark in marks if marks is not None else ():
                    gone[mark["start"]:mark["end"]] = True
                rows.append((len(data), int(gone.sum()), len(_runs(gone)[0]), data[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(
                doc_id=frame["doc_id"].astype("Int64"))

    joined = docs.select("doc_id", "text").join(
        marked.hint("shuffle_hash"), F.xxhash64("text") == F.col("marked_id"), "left")
    return joined.select("doc_id", "text", "whole", "marks").mapInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What remains of every document once repeated passages are removed."""
    return remove_repeats(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
