import random
import re

import pytest
from cases import corpus, documents, made_up_rows, prose

from dialsense.llm import benchmark_items as B

ITEMS = "item_id long, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    """Hit words and item ids, by comparing every window with every place of the text."""
    have, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        n = min(window, len(item))
        for at in range(len(item) - n + 1 if n else 0):
            for p in range(len(have) - n + 1):
                if have[p:p + n] == item[at:at + n]:
                    hit.update(range(p, p + n))
                    found.add(item_id)
    return len(have), len(hit), sorted(str(i) for i in found if i is not None)


def made_up_items():
    base = prose(1, 120)
    return [(1, " ".join(base.split()[20:45]).upper()), (2, "one"), (3, "a, b; C d!"), (4, "c d"), (5, None), (6, "?!"),
            (7, "ha " * 30), (8, "ha ha"), (2, "one"), (None, "two"), (9, "中文 字 x"), (10, prose(6, 12))]


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_equals_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(B, "BLOCK_BYTES", block_bytes)
    rows, items = made_up_rows(), made_up_items()
    found = B.find_items(documents(spark, rows), spark.createDataFrame(items, ITEMS)).collect()
    got = sorted((r.text or "", r.found.n_words, sum(s.stop - s.start for s in r.found.spans), r.found["items"]) for r in found)
    assert got == sorted((t or "", *expected(t, items)) for _, t, *_ in rows)


def test_automaton_on_random_words_of_a_small_alphabet():
    r = random.Random(5)
    for _ in range(300):
        draw = lambda n: " ".join(r.choice("ab" if r.random() < .8 else "c") for _ in range(r.randint(0, n)))
        items = [(str(i), draw(9)) for i in range(r.randint(1, 6))]
        text = draw(40)
        spans, names = B.ItemAutomaton([(i, t.encode()) for i, t in items], 4).search(B.words_of(text.encode()))
        assert (len(words(text)), sum(b - a for a, b in spans), sorted(names)) == expected(text, items, 4)


def test_passages_are_cut_and_covered_documents_left_out(spark):
    item = prose(30, 15)
    rows = [(1, f"Before it. {item.upper()}! " + prose(31, 40), "en", "a", 1), (2, item, "en", "a", 1),
            (3, prose(32, 9), None, None, None), (4, None, None, None, None), (5, "", None, None, None)]
    clean = B.without_items(documents(spark, rows), spark.createDataFrame([(1, item)], ITEMS))
    assert {r.doc_id: r.text for r in clean.collect()} == {
        1: "Before it. ! " + prose(31, 40), 3: prose(32, 9), 4: None, 5: ""}


def test_no_items_and_no_documents(spark, odd):
    none = spark.createDataFrame([], ITEMS)
    found = B.find_items(corpus(spark, odd), none)
    assert found.where("size(found.spans) > 0 OR found.n_words IS NULL").count() == 0
    assert B.find_items(documents(spark, []), spark.createDataFrame(made_up_items(), ITEMS)).count() == 0
