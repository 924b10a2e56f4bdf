"""Exact nearest vectors by integer inner product, through a bit-sliced index.

Vectors are turned into integers and dealt into blocks. The index of a block
keeps, beside the vectors, the highest bits of every component as bitmaps with
one bit per vector. A query's approximate scores are added up on the bitmaps
alone, for all vectors of a block at once; walking down from the most
significant bit of the sums finds the score of the k-th best vector. Rows too
close to that boundary to be told apart by the kept bits are scored exactly,
so the result is exact.

Vectors that are null, or hold a null or non-finite component, take no part,
nor do rows without an id. A row never finds rows of its own id. Of vectors of
different length, the shorter one counts as zero beyond its end. Repeated rows
are found each for itself; a query that is repeated is answered once. Empty
tables give an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm.text import read_table

SCALE = 1024
NEIGHBOURS = 10
#: Vectors of a block, queries answered together, and bits kept per component.
BLOCK_ROWS = 16_384
QUERY_ROWS = 256
KEPT_BITS = 6


def quantise(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): floor(SCALE * x) per component, unusable rows left out."""
    x = F.col("embedding")
    return (vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & F.forall(
                x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
            .select("vec_id", F.transform(
                x, lambda v: F.floor(v.cast("double") * SCALE).cast("long")).alias("vector")))


def pack(vectors: DataFrame, rows: int) -> DataFrame:
    """Blocks of about `rows` vectors: (ids, components, width) as binary int64."""
    blocks = max(1, -(-vectors.count() // rows))

    def stack(frame: pd.DataFrame) -> pd.DataFrame:
        width = int(frame["vector"].map(len).max())
        matrix = np.zeros((len(frame), width), "<i8")
        for i, v in enumerate(frame["vector"]):
            matrix[i, :len(v)] = v
        return pd.DataFrame({"ids": [frame["vec_id"].to_numpy("<i8").tobytes()],
                             "components": [matrix.tobytes()], "width": [width]})

    return (vectors.groupBy(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)))
            .applyInPandas(stack, "ids binary, components binary, width long"))


class BitSlices:
    """The highest bits of every component of a block, as bitmaps over its rows."""

    def __init__(self, matrix: np.ndarray):
        raised = matrix - matrix.min(axis=0)
        self.shift = max(0, int(raised.max(initial=0)).bit_length() - KEPT_BITS)
        raised >>= self.shift
        self.words = -(-len(matrix) // 64)
        bits = np.zeros((matrix.shape[1], KEPT_BITS, self.words * 64), bool)
        for b in range(KEPT_BITS):
            bits[:, b, :len(matrix)] = (raised.T >> b) & 1
        self.slices = np.packbits(bits, axis=2, bitorder="little").view("<u8")

    def bitmap(self, rows: np.ndarray) -> np.ndarray:
        held = np.zeros(self.words * 64, bool)
        held[:len(rows)] = rows
        return np.packbits(held, bitorder="little").view("<u8")

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Bitmaps of the approximate scores, least significant first.

        Components that the query weighs negatively enter as complements, which
        shifts all scores alike.
        """
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for d in np.flatnonzero(query):
            weight = abs(int(query[d]))
            own = self.slices[d] if query[d] > 0 else ~self.slices[d]
            for j in range(weight.bit_length()):
                if weight >> j & 1:
                    for b in range(KEPT_BITS):
                        columns[b + j].append(own[b][None])
        sums, c = [], 0
        while c <= max(columns, default=-1):
            stack = np.concatenate(columns[c]) if columns[c] else np.zeros((1, self.words), "<u8")
            while len(stack) > 1:
                n = max(1, len(stack) // 3)
                one, two = stack[:n], stack[n:2 * n]
                three = stack[2 * n:3 * n] if len(stack) > 2 else np.zeros_like(one)
                half = one ^ two
                columns[c + 1].append((one & two) | (half & three))
                stack = np.concatenate([half ^ three, stack[3 * n:]])
            sums.append(stack[0])
            c += 1
        return sums


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def kth_score(sums: list[np.ndarray], among: np.ndarray, k: int) -> int:
    """The k-th highest sum among the given rows (0 if there are fewer)."""
    above, level, score = 0, among, 0
    for s in range(len(sums) - 1, -1, -1):
        higher = level & sums[s]
        n = _count(higher)
        if above + n >= k:
            level, score = higher, score | 1 << s
        else:
            above, level = above + n, level & ~sums[s]
    return score


def at_least(sums: list[np.ndarray], among: np.ndarray, bound: int) -> np.ndarray:
    """Bitmap of the rows among the given ones whose sum is at least `bound`."""
    if bound <= 0:
        return among
    greater, equal = np.zeros_like(among), among
    for s in range(len(sums) - 1, -1, -1):
        if bound >> s & 1:
            equal = equal & sums[s]
        else:
            greater, equal = greater | (equal & sums[s]), equal & ~sums[s]
    return greater | equal


def search_block(ids: np.ndarray, matrix: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query its number, and ids and exact scores of the block's k best rows."""
    width = max(matrix.shape[1], queries.shape[1])
    matrix = np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    index = BitSlices(matrix)
    for n, query in enumerate(queries):
        others = index.bitmap(ids != query_ids[n])
        sums = index.scores(query)
        unseen = int(np.abs(query).sum()) if index.shift else 0
        close = at_least(sums, others, kth_score(sums, others, k) - unseen)
        rows = np.flatnonzero(np.unpackbits(close.view("u1"), bitorder="little"))
        scores = matrix[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        yield n, ids[rows][best], scores[best]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best rows of `vectors`.

    Every block of queries meets every block of the index; a pair of blocks
    returns k rows per query, however many vectors it holds.
    """
    ship_with_udfs(__name__)
    spark = vectors.sparkSession
    index_path, query_path = new_work_dir(spark, "bit-slices"), new_work_dir(spark, "queries")
    pack(quantise(vectors), BLOCK_ROWS).write.parquet(index_path)
    pack(quantise(queries).distinct(), QUERY_ROWS).write.parquet(query_path)
    blocks = spark.read.parquet(index_path)
    asked = spark.read.parquet(query_path).select(
        F.col("ids").alias("query_ids"), F.col("components").alias("query_components"),
        F.col("width").alias("query_width"))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                matrix = np.frombuffer(row.components, "<i8").reshape(len(ids), row.width)
                queries = np.frombuffer(row.query_components, "<i8").reshape(len(query_ids), row.query_width)
                for n, best_ids, scores in search_block(ids, matrix, query_ids, queries, k):
                    yield pd.DataFrame({"query_id": query_ids[n], "query": zlib.crc32(queries[n].tobytes()),
                                        "vec_id": best_ids, "score": scores})

    found = blocks.repartition(F.xxhash64("ids")).crossJoin(asked).mapInPandas(
        search, "query_id long, query long, vec_id long, score long")
    best = W.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))
