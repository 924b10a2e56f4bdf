import re
from collections import defaultdict

import pytest
from cases import as_rows, corpus, documents, made_up_rows

from dialsense.llm import mixing as M

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes):
    """Targets by repeated resharing."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, open_ = {}, 1.5 * sum(sizes.values()), set(order)
    while open_:
        per = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * per > 2 * sizes[s]}
        for s in full or open_:
            target[s] = 2.0 * sizes[s] if full else weight[s] * per
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("made_up", [True, False])
def test_words_taken_meet_targets(spark, odd, made_up):
    docs = documents(spark, made_up_rows()) if made_up else corpus(spark, odd)
    source = {(r.doc_id, len(WORD.findall(r.text or ""))): r.source for r in docs.collect()}
    planned = M.plan_mix(docs.select("doc_id", "text", "source")).collect()
    rows = M.mix_report(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in docs.collect():
        sizes[r.source] += len(WORD.findall(r.text or ""))
    want = expected_targets(sizes)
    assert all((r.doc_id, r["size"]) in source for r in rows)
    assert sorted(r.taken for r in rows) == sorted(r.taken for r in planned)
    largest = defaultdict(int)
    for r in planned:
        s, size = r.doc.source, r["size"]
        assert r.target == pytest.approx(want[s]) and r.source_size == sizes[s]
        # A document is taken in each pass in which its middle comes before the target.
        middles = [r.start + nth * sizes[s] + size / 2 for nth in range(2)]
        assert r.taken == size * sum(m <= int(want[s] + 1e-6) for m in middles)
        taken[s] += r.taken
        largest[s] = max(largest[s], size)
    assert all(abs(taken[s] - t) <= largest[s] / 2 + 1 for s, t in want.items())
    assert as_rows(M.mix_report(docs), "doc_id", "taken") == as_rows(M.mix_report(docs.repartition(7)), "doc_id", "taken")


def test_training_order_holds_the_words_taken(spark):
    docs = documents(spark, made_up_rows())
    mixed = M.training_order(docs)
    assert mixed.columns == docs.columns
    words = sum(len(WORD.findall(r.text)) for r in mixed.collect())
    assert words == sum(r.taken for r in M.mix_report(docs).collect())
    assert {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}
    assert M.training_order(documents(spark, [])).count() == 0
    assert M.mix_report(documents(spark, [])).count() == 0
