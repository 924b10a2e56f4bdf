"""Mine phrases whose words keep company more often than chance.

Texts are parted at punctuation and line ends into pieces, and those into
words; A-Z count as a-z. Within a language, every phrase of up to three words
is counted, and a phrase is scored by how often it occurs against how often
its parts do.

Counting works on weighted automata: an acyclic graph in which a path spells a
phrase and ends in its count. A task sorts the phrases of a stretch of text
and builds the automaton from them in one pass, arcs in order, each new prefix
opening a state. It hands on one part for each range of prefixes. A range's
parts from all tasks are united, counts of equal paths summed, and paths too
rare for a phrase or a part of one are dropped: a part is never rarer than the
whole. Ranges run over a hash of the first two words, so a frequent first word
is spread over all of them. Looking up the parts composes each phrase's cuts
with the paths that are left.

A null or blank text has no words. A null language is `und`. Repeated rows
count again. An empty table gives no phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm.rolling import mixed
from dialsense.llm.text import read_table

#: Least occurrences of a phrase.
LEAST = 10
#: Score of a phrase whose parts never occur without it.
ONE = 1_000_000
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 50
REPORTED = 2000

#: Bytes of text of which a task makes one automaton, and for each of which there is one range of prefixes.
STRETCH_BYTES = 16 << 20
RANGE_BYTES = 8 << 20

#: A-Z become a-z, a tab a space, and everything that ends a piece a full stop.
_PLAIN = bytes(bytes(range(256)).lower()).translate(
    bytes(32 if b == 9 else 46 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256)))


def _arcs(ids: np.ndarray, is_word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (first, following id), their counts, and each place's pair (-1 where a piece ends)."""
    at = np.flatnonzero((first[:len(ids)] >= 0) & is_word)
    pairs, place, counts = np.unique(first[at].astype("u8") << np.uint64(32) | ids[at].astype("u8"),
                                     return_inverse=True, return_counts=True)
    where = np.full(len(ids), -1, "i8")
    where[at] = place
    return (pairs >> np.uint64(32)).astype("i4"), pairs.astype("u4").view("i4"), counts, where


class CountAutomaton:
    """Counts of phrases of up to three words, as arcs of an acyclic automaton.

    `pairs` has an arc pair for every two-word prefix: first word, second word
    and count. A single word is a pair with the empty word, id 0. `thirds` has
    the third arcs: the pair they follow, third word and count. Arcs are in
    order, and words are ids into `words`.
    """

    def __init__(self, words: pa.Array, pairs: np.ndarray, thirds: np.ndarray):
        self.words, self.pairs, self.thirds = words, pairs, thirds

    @classmethod
    def of_text(cls, text: bytes) -> CountAutomaton:
        """The automaton of a text in which only blanks part words and full stops pieces."""
        tokens = pc.ascii_split_whitespace(pa.array([text.replace(b".", b" . ").decode()], pa.large_string())).flatten()
        tokens = pa.concat_arrays([pa.array(["", "."], tokens.type), tokens]).dictionary_encode()
        ids = np.asarray(tokens.indices)[2:]
        is_word = ids > 1
        n = len(ids)
        one, count = np.unique(ids[is_word], return_counts=True)
        before = np.concatenate([[-1], np.where(is_word, ids, -1)])[:n]
        a, b, pair_count, place = _arcs(ids, is_word, before)
        state, c, third_count, _ = _arcs(ids, is_word, np.concatenate([[-1], place])[:n])
        pairs = np.stack([np.concatenate([a, one]), np.concatenate([b, np.zeros(len(one), "i4")]),
                          np.concatenate([pair_count, count])]).astype("i8")
        return cls(tokens.dictionary, pairs, np.stack([state, c, third_count]).astype("i8"))

    def ranges(self, n: int) -> Iterator[tuple[int, CountAutomaton]]:
        """One automaton for each of n ranges of two-word prefixes."""
        hashes = np.array([crc32(w) for w in self.words.cast(pa.large_binary()).to_pylist()], "u8")
        key = mixed(hashes[self.pairs[0]] << np.uint64(32) | hashes[self.pairs[1]])
        of_pair = ((key >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype("i8")
        of_third = of_pair[self.thirds[0]]
        by_pair, by_third = np.argsort(of_pair, kind="stable"), np.argsort(of_third, kind="stable")
        pair_ends = np.searchsorted(of_pair[by_pair], np.arange(n + 1))
        third_ends = np.searchsorted(of_third[by_third], np.arange(n + 1))
        new_place = np.empty(len(by_pair), "i8")
        for i in range(n):
            own = by_pair[pair_ends[i]:pair_ends[i + 1]]
            if len(own):
                new_place[own] = np.arange(len(own))
                pairs, thirds = self.pairs[:, own], self.thirds[:, by_third[third_ends[i]:third_ends[i + 1]]]
                thirds[0] = new_place[thirds[0]]
                used, short = np.unique(np.concatenate([pairs[0], pairs[1], thirds[1]]), return_inverse=True)
                pairs[0], pairs[1], thirds[1] = np.split(short, [len(own), 2 * len(own)])
                yield i, CountAutomaton(self.words.take(pa.array(used)), pairs, thirds)

    def to_bytes(self) -> bytes:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        columns = [self.words, *(pa.array(x.astype("i4") if x.max(initial=0) < 1 << 31 else x)
                                 for x in (*self.pairs, *self.thirds))]
        for column in columns:
            with pa.ipc.new_stream(sink, pa.schema([("x", column.type)]), options=options) as out:
                out.write_batch(pa.record_batch([column], ["x"]))
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        source = pa.BufferReader(data)
        words, *rows = (pa.ipc.open_stream(source).read_all()["x"].combine_chunks() for _ in range(7))
        rows = [np.asarray(r).astype("i8") for r in rows]
        return cls(words, np.stack(rows[:3]), np.stack(rows[3:]))

    @classmethod
    def union(cls, parts: list[CountAutomaton]) -> CountAutomaton:
        """All paths of the parts, with the counts of equal ones summed."""
        words = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        ids = np.asarray(words.indices)
        word_at = np.cumsum([0, *(len(p.words) for p in parts)])
        pair_at = np.cumsum([0, *(p.pairs.shape[1] for p in parts)])

        def summed(first: np.ndarray, second: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            keys, place = np.unique(first.astype("u8") << np.uint64(32) | second.astype("u8"), return_inverse=True)
            total = np.zeros(len(keys), "i8")
            np.add.at(total, place, counts)
            return np.stack([(keys >> np.uint64(32)).astype("i8"), (keys & np.uint64(0xFFFFFFFF)).astype("i8"), total]), place

        of = lambda rows, i: np.concatenate([getattr(p, rows)[i] for p in parts])
        shifted = lambda rows, i, at: np.concatenate([getattr(p, rows)[i] + a for p, a in zip(parts, at)])
        pairs, place = summed(ids[shifted("pairs", 0, word_at)], ids[shifted("pairs", 1, word_at)], of("pairs", 2))
        thirds, _ = summed(place[shifted("thirds", 0, pair_at)], ids[shifted("thirds", 1, word_at)], of("thirds", 2))
        return cls(words.dictionary, pairs, thirds)

    def paths(self, least: int) -> tuple[list[list[str]], list[int]]:
        """Phrases with at least that count, and their counts."""
        text = self.words.to_pylist()
        pair, third = self.pairs[:, self.pairs[2] >= least], self.thirds[:, self.thirds[2] >= least]
        found = [[text[a], text[b]] if text[b] else [text[a]] for a, b in zip(*pair[:2])]
        found += [[text[self.pairs[0][s]], text[self.pairs[1][s]], text[c]] for s, c in zip(*third[:2])]
        return found, [*pair[2].tolist(), *third[2].tolist()]

    def n_words(self) -> int:
        """Occurrences of all single words."""
        empty = pc.index(self.words, pa.scalar("", self.words.type)).as_py()
        return int(self.pairs[2][self.pairs[1] == empty].sum()) if empty >= 0 else 0


def phrase_counts(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, words, count) of every phrase of up to three words with at least `least` occurrences.

    One more row for each language and range has null words and the number of word occurrences.
    """
    ship_with_udfs(__name__)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_ranges = max(1, -(-total // RANGE_BYTES))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        size = 0

        def parts() -> Iterator[pa.RecordBatch]:
            for lang, pieces in held.items():
                for i, part in CountAutomaton.of_text(b".".join(pieces)).ranges(n_ranges):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang]), pa.array([i]), pa.array([part.to_bytes()])], ["lang", "range", "automaton"])
            held.clear()

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                plain = text.as_py().translate(_PLAIN)
                held.setdefault(lang, []).append(plain)
                size += len(plain)
                if size >= STRETCH_BYTES:
                    yield from parts()
                    size = 0
        yield from parts()

    def unite(key: tuple, parts: pa.Table) -> pa.Table:
        united = CountAutomaton.union([CountAutomaton.from_bytes(a) for a in parts["automaton"].to_pylist()])
        words, counts = united.paths(least)
        return pa.table({"lang": pa.array([key[0].as_py()] * (len(words) + 1), pa.string()),
                         "words": pa.array([*words, None], pa.list_(pa.string())),
                         "count": pa.array([*counts, united.n_words()], pa.int64())})

    parts = texts.mapInArrow(build, "lang string, range long, automaton binary")
    return parts.groupBy("lang", "range").applyInArrow(unite, "lang string, words array<string>, count long")


def phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of every phrase of two or three words that no longer one absorbs.

    a counts the phrase, l and r the two parts of its lowest-scoring cut, and n
    all words of the language; score is ONE * a * a / (l * r), rounded down.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "phrases")
    phrase_counts(docs, least).write.parquet(path)
    stored = spark.read.parquet(path)
    n_words = stored.where("words IS NULL").groupBy("lang").agg(F.sum("count").alias("n"))
    counts = stored.where("words IS NOT NULL").select(
        "lang", "words", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"))
    candidates = counts.where(F.size("words") > 1)

    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("right"))
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))
    score = F.expr(f"CAST(a AS decimal(16,0)) * CAST(a AS decimal(15,0)) * CAST({ONE} AS decimal(7,0))"
                   " div (CAST(l AS decimal(19,0)) * CAST(r AS decimal(18,0)))")
    scored = (cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    inner = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.array(
        F.array_join(F.slice("words", 1, 2), " "), F.array_join(F.slice("words", 2, 2), " "))).alias("phrase"))
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * ABSORBED_PERCENT))
    return kept.join(n_words, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(found: DataFrame, most: int = REPORTED) -> DataFrame:
    """The `most` highest-scoring phrases of each language, with their rank from 1.

    Each of many shares of a language gives its own best before they meet in one task.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    shares = W.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    shortlist = found.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= most)
    ranked = shortlist.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most)


def language_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most telling phrases of each language of the corpus."""
    return best_phrases(phrases(read_table(spark, source_dir, "documents"))).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
