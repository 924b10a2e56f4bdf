import random
import re

import numpy as np
import pandas as pd
import pytest
from cases import as_rows, corpus, documents, made_up_rows, prose
from pyspark.sql import functions as F

from dialsense.llm import near_duplicates as N
from dialsense.llm.text import small_batches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, n):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    parent = list(range(len(rows)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return sorted(((r[0], len(s), lowest.get(root(i))) for i, (r, s) in enumerate(zip(rows, sets))), key=repr)


def family(seed, size):
    """Near copies of one text, each with a few words changed."""
    r, base = random.Random(seed), prose(seed, 150).split()
    for i in range(size):
        words = list(base)
        for _ in range(r.randint(0, 8)):
            words[r.randrange(150)] = f"new{r.randrange(10**6)}"
        yield seed * 1000 + i, " ".join(words)


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, n, percent):
    rows = [r[:2] for r in made_up_rows()] + [x for s in range(11, 15) for x in family(s, 60)]
    docs = documents(spark, [(*r, None, None, None) for r in rows])
    got = as_rows(N.near_duplicates(docs, n, percent), "doc_id", "n_shingles", "component_id")
    assert got == expected(rows, n, percent)


def test_corpus_equals_brute_force(spark, odd):
    rows = [(r.doc_id, r.text) for r in corpus(spark, odd).collect()]
    got = as_rows(N.document_groups(spark, odd), "doc_id", "n_shingles", "component_id")
    assert got == expected(rows, 4, 85)


def test_one_of_each_group_stays(spark):
    rows = made_up_rows()
    docs = documents(spark, rows)
    kept = N.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 2, 3}.isdisjoint(ids) and ids.count(0) == 1
    assert ids.count(5) == 2 and ids.count(None) == 2 and {6, 7, 8} <= set(ids)
    assert N.keep_one_of_each(documents(spark, [])).count() == 0


def test_changed_copies_are_compared_with_their_original(spark, tmp_path, monkeypatch):
    # A made-up text and copies with one or two new words each: two changes are as far from one as is just no link.
    r, base = random.Random(3), prose(3, 150).split()
    rows = [(0, " ".join(base))]
    for i in range(1, 301):
        words = list(base)
        for at in r.sample(range(4, 146, 8), 1 + i % 2):
            words[at] = f"new{i}x{at}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(N, "new_work_dir", lambda spark, purpose: str(tmp_path / purpose))
    docs = documents(spark, [(*row, None, None, None) for row in rows])
    assert {x.component_id for x in N.near_duplicates(docs, 4, 85).collect()} == {0}
    assert spark.read.parquet(str(tmp_path / "near-duplicates" / "crossing")).count() < 1000


def test_long_texts_reach_a_worker_a_few_at_a_time(spark):
    def measure(frames):
        for frame in frames:
            yield pd.DataFrame({"size": [int(frame["text"].str.len().sum())]})

    # 40 made-up texts of 1 MB.
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("ab "), 350_000).alias("text"))
    with small_batches(spark):
        sizes = [r["size"] for r in texts.mapInPandas(measure, "size long").collect()]
    assert sum(sizes) == 42_000_000 and max(sizes) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000"


@pytest.mark.parametrize("sizes", [(0, 1), (63, 64), (900, 1100), (40, 5000)])
def test_parities_never_exceed_the_true_difference(sizes):
    r = np.random.default_rng(sum(sizes))
    pool = r.integers(0, 2**63, 6000).astype("u8")
    one, two = (np.unique(r.choice(pool, s, replace=False)) for s in sizes)
    bound = N.fewest_differences(N.parities(one), N.parities(two))
    assert bound <= len(np.setxor1d(one, two))
    assert N.fewest_differences(N.parities(one), N.parities(one)) == 0
