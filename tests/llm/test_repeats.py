import hashlib
from collections import Counter

import pytest
from cases import as_rows, corpus, documents, made_up_rows, prose

from dialsense.llm import repeats as R


def expected(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[p:p + 200] for _, d in data for p in range(len(d) - 199))
    for doc_id, d in data:
        gone = bytearray(len(d))
        for p in range(len(d) - 199):
            if seen[d[p:p + 200]] > 1:
                gone[p:p + 200] = b"\1" * 200
        runs = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone) if not g)
        yield doc_id, len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()


def result(df):
    return sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("most_places", [50_000, 2])
def test_equals_brute_force(spark, monkeypatch, most_places):
    whole = R.repeated_spans
    monkeypatch.setattr(R, "repeated_spans", lambda docs: whole(docs, most_places))
    passage = prose(20, 80)
    rows = [r[:2] for r in made_up_rows() if len(r[1] or "") < 10_000]
    rows += [(100 + i, f"{prose(30 + i, 40)} {passage[i:]} {prose(60 + i, 9 * i)}") for i in range(12)]
    # Ends that differ by one byte around the length at which strings count.
    rows += [(200 + i, "é" + passage[40:40 + 197 + i] + "ß" + str(i)) for i in range(5)]
    rows += [(300, "xy" * 99), (301, "xy" * 100), (302, "xy" * 101), (303, "z" * 201), (304, passage + passage)]
    docs = documents(spark, [(*r, None, None, None) for r in rows])
    assert result(R.remove_repeats(docs)) == sorted(expected(rows), key=repr)


def test_copies_of_a_passage_are_not_taken_apart_one_by_one(spark, monkeypatch):
    """A frequent passage in many made-up texts has five different surroundings; only these are compared."""
    compared, windows = [], R.compare_windows
    monkeypatch.setattr(R, "compare_windows", lambda found: compared.append(found.count()) or windows(found))
    passage = prose(21, 150)
    rows = [(i, f"{prose(100 + i, 30)} {prose(i % 5, 90)} {passage} {prose(5 + i % 5, 90)}") for i in range(40)]
    marks = R.repeated_spans(documents(spark, [(*r, None, None, None) for r in rows]), 39)
    assert marks.count() == 40 and compared == [0]


def test_corpus_equals_brute_force(spark, odd):
    docs = corpus(spark, odd).where("doc_id < 250")
    assert result(R.remove_repeats(docs)) == sorted(
        expected([(r.doc_id, r.text) for r in docs.collect()]), key=repr)


def test_empty(spark):
    assert R.remove_repeats(documents(spark, [])).count() == 0
