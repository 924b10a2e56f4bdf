import random
from hashlib import sha256
from itertools import groupby

import pytest
from cases import corpus, documents, made_up_rows
from pyspark.sql import functions as F

from dialsense.llm import manifest as M


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    i, text, lang, source, n = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n, text)))


def climb(nodes):
    """Root of the nodes, and each node's siblings from the lowest level up."""
    proofs, place = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            proofs[i] += "".join(nodes[q] for q in range(p // 8 * 8, min(len(nodes), p // 8 * 8 + 8)) if q != p)
            place[i] = p // 8
        nodes = [digest(*nodes[at:at + 8]) for at in range(0, len(nodes), 8)]
    return nodes[0] if nodes else None, proofs


def expected(rows):
    """Per row: key, leaf, subroot, root and siblings, by building every level of the tree."""
    lang = lambda r: (r[2] is not None, (r[2] or "").encode())
    rows = sorted(rows, key=lambda r: (lang(r), r[0] is not None, r[0] or 0, leaf(r)))
    trees = [(g, *climb([leaf(r) for r in g])) for g in (list(g) for _, g in groupby(rows, lang))]
    root, above = climb([t[1] for t in trees])
    return sorted(((r[0], leaf(r), subroot, root, own + outer) for (g, subroot, proofs), outer in zip(trees, above)
                   for r, own in zip(g, proofs)), key=repr)


def result(found):
    return sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof.replace(".", "").replace("/", ""))
                   for r in found.collect()), key=repr)


@pytest.mark.parametrize("steps", [3, 1])
def test_equals_a_tree_built_level_by_level(spark, odd, monkeypatch, steps):
    monkeypatch.setattr(M, "STEPS", steps)
    monkeypatch.setattr(M, "BLOCK", 8 ** steps)
    for docs in (documents(spark, made_up_rows()), corpus(spark, odd)):
        rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in docs.collect()]
        assert result(M.manifest(docs, "lang", "doc_id", M.COLUMNS)) == expected(rows)


def test_sizes_around_full_runs_and_many_groups(spark):
    r = random.Random(1)
    rows = [(i, "x", f"l{n}", None, r.randint(0, 9)) for n in (1, 7, 8, 9, 64, 65, 511, 512, 513) for i in range(n)]
    found = M.manifest(documents(spark, rows), "lang", "doc_id", M.COLUMNS)
    assert result(found) == expected(rows)


def test_changed_rows_do_not_fold_to_the_root(spark):
    rows = made_up_rows()
    changed = M.manifest(documents(spark, rows), "lang", "doc_id", M.COLUMNS,
                         {"text": F.when(F.col("doc_id") == 3, "changed").otherwise(F.col("text"))})
    assert {r.doc_id for r in changed.collect() if r.folded_root != r.root} == {3}


def test_empty(spark):
    assert M.manifest(documents(spark, []), "lang", "doc_id", M.COLUMNS).count() == 0
