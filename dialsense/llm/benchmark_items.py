"""Find passages of benchmark items in documents, and cut them out.

Words are runs of ASCII letters, digits and any other non-ASCII characters;
A-Z count as a-z. Every `window` consecutive words of an item are forbidden,
and so is a shorter item as a whole. The items' words go into a generalised
suffix automaton, which knows every run of words that stands in any item.
A document streams through it once: at each word the automaton holds the
longest run ending there that also stands in an item.

Items are dealt into blocks of a bounded number of bytes. Each block's
automaton is built in a task of its own, and the documents stream through one
after the other, so memory follows neither the items nor the documents.

A null or blank text has no words; an item without words is found nowhere.
Items of one id count once. Items without an id are found, but not listed.
Repeated documents are each searched for themselves. Without items, documents
come back with nothing found.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm.text import read_table

#: Consecutive words of an item that may not occur in a document.
WINDOW = 10
#: Share of a document's words from which the document goes as a whole.
MOST_COVERED = 0.5
#: Bytes of item text in one automaton; one longer item makes a larger one.
BLOCK_BYTES = 1 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Every byte that is in no word becomes a space, and A-Z become a-z.
_AS_WORDS = bytes(b if _WORD.fullmatch(bytes([b])) else 32 for b in bytes(range(256)).lower())

FOUND = "n_words long, spans array<struct<start: int, stop: int>>, items array<string>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_AS_WORDS).split() if text else []


class ItemAutomaton:
    """All runs of words of the items, as states joined by words.

    A state stands for runs that end at the same places of the items. `length`
    is that of its longest run, and `link` leads to the state of the longest
    shorter run that ends in more places.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window: int = WINDOW):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        split = [(name, w) for name, text in items if (w := words_of(text))]
        for _, item in split:
            last = 0
            for word in item:
                last = self._extended(last, word)
        #: Per state, the items of which a forbidden run of that length ends there.
        self.ends: dict[int, dict[int, set]] = {}
        for name, item in split:
            state, run = 0, min(window, len(item))
            for i, word in enumerate(item):
                state = self.step[state][word]
                while self.length[self.link[state]] >= run:
                    state = self.link[state]
                if i + 1 >= run:
                    self.ends.setdefault(state, {}).setdefault(run, set()).add(name)
        #: Per state, the least number of matching words with which a forbidden run ends there.
        self.least = [1 << 60] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.least[state] = min([self.least[self.link[state]], *self.ends.get(state, ())])

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> ItemAutomaton:
        known = cls([])
        vars(known).update(pickle.loads(data))
        return known

    def _state(self, length: int, step: dict, link: int) -> int:
        self.length.append(length)
        self.step.append(step)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for `state`'s longest run and the word, parted from longer runs if need be."""
        to = self.step[state][word]
        if self.length[to] == self.length[state] + 1:
            return to
        short = self._state(self.length[state] + 1, dict(self.step[to]), self.link[to])
        self.link[to] = short
        while state >= 0 and self.step[state].get(word) == to:
            self.step[state][word] = short
            state = self.link[state]
        return short

    def _extended(self, last: int, word: bytes) -> int:
        """The state of the item read so far and the word."""
        if word in self.step[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words that belong to forbidden runs, joined where they meet, and their items."""
        step, link, length, least = self.step, self.link, self.length, self.least
        start_of = step[0].get
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = run = 0
        for i, word in enumerate(words):
            if state:
                to = step[state].get(word)
                while to is None and state:
                    state = link[state]
                    run = length[state]
                    to = step[state].get(word)
            else:
                to = start_of(word)
            if to is None:
                run = 0
                continue
            state = to
            run += 1
            if run >= least[state]:
                start = i + 1 - self._report(state, run, items)
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        return spans, items

    def _report(self, state: int, run: int, items: set) -> int:
        """Add the items whose forbidden runs end here; words back to the start of the longest."""
        longest = 0
        while state > 0:
            for size, names in self.ends.get(state, {}).items():
                if size <= run:
                    longest = max(longest, size)
                    items |= names
            state = self.link[state]
        return longest


def _automata(items: DataFrame, window: int) -> Iterator[bytes]:
    """The automaton of each block of items, one at a time."""
    spark = items.sparkSession
    named = items.select(F.col("item_id").cast("string").alias("item"), F.encode("text", "utf-8").alias("text"))
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES)
    path = new_work_dir(spark, "item_automata")

    def build(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        automaton = ItemAutomaton(zip(frame["item"], frame["text"]), window)
        return pd.DataFrame({"block": [key[0]], "automaton": [automaton.to_bytes()]})

    if blocks:
        (named.where("text IS NOT NULL").withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
         .groupBy("block").applyInPandas(build, "block long, automaton binary").write.parquet(path))
        built = spark.read.parquet(path)
        for block in range(blocks):
            for row in built.where(F.col("block") == block).collect():
                yield bytes(row["automaton"])


def _union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if out and out[-1][1] >= start:
            start, stop = out[-1][0], max(stop, out.pop()[1])
        out.append((start, stop))
    return out


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with a column `found`: number of words, spans of words from items, and those items' ids.

    Spans are (first word, word after the last), apart from each other and in
    order. An input column named `found` is replaced.
    """
    ship_with_udfs(__name__)
    spark = docs.sparkSession
    nothing = F.struct(F.lit(None).cast("long").alias("n_words"),
                       F.array().cast("array<struct<start: int, stop: int>>").alias("spans"),
                       F.array().cast("array<string>").alias("items"))
    docs = docs.withColumn("found", nothing)

    def searched(docs: DataFrame, automaton: bytes | None) -> DataFrame:
        block = spark.sparkContext.broadcast(automaton)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = ItemAutomaton.from_bytes(block.value) if block.value else None
            for batch in batches:
                counts, spans, names = [], [], []
                at = batch.schema.get_field_index("found")
                texts = batch.column("text").cast(pa.binary())
                for text, before in zip(texts, batch.column(at)):
                    words = words_of(text.as_py())
                    here, items = known.search(words) if known else ([], set())
                    if earlier := before["spans"].as_py():
                        here = _union([*here, *((s["start"], s["stop"]) for s in earlier)])
                        items = items.union(before["items"].as_py())
                    counts.append(len(words))
                    spans.append([{"start": a, "stop": b} for a, b in here])
                    names.append(sorted(items - {None}))
                found = pa.StructArray.from_arrays(
                    [pa.array(counts, pa.int64()), pa.array(spans, _SPANS), pa.array(names, pa.list_(pa.string()))],
                    ["n_words", "spans", "items"])
                yield pa.RecordBatch.from_arrays([*batch.columns[:at], found, *batch.columns[at + 1:]],
                                                 names=batch.schema.names)

        return docs.mapInArrow(search, docs.schema)

    automata = 0
    for automaton in _automata(items, window):
        docs, automata = searched(docs, automaton), automata + 1
    return docs if automata else searched(docs, None)


def words_found(found: Column) -> Column:
    """How many words lie in the spans."""
    return F.aggregate(found["spans"], F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])


def without_items(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                  most_covered: float = MOST_COVERED) -> DataFrame:
    """`docs` with the passages of items cut from their texts.

    Documents of which at least `most_covered` of the words come from items
    are left out.
    """
    found = find_items(docs, items, window)
    kept = found.where(~(words_found(F.col("found")) >= F.col("found.n_words") * F.lit(most_covered))
                       | (F.size("found.spans") == 0))

    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text: str | None, spans: list) -> str | None:
            if text is None or not len(spans):
                return text
            data = text.encode()
            places = [m.span() for m in _WORD.finditer(data.lower())]
            parts, at = [], 0
            for span in spans:
                parts.append(data[at:places[span["start"]][0]])
                at = places[span["stop"] - 1][1]
            return b"".join([*parts, data[at:]]).decode()

        return pd.Series([one(t, s) for t, s in zip(text, spans)], dtype=object)

    text = F.pandas_udf(cut, "string")(F.col("text"), F.col("found.spans"))
    return kept.withColumn("text", F.when(F.size("found.spans") > 0, text).otherwise(F.col("text"))).drop("found")


def document_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents of the corpus hold passages of benchmark items, and how much of them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, source_dir, "benchmark"))
    hit = words_found(F.col("found"))
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
