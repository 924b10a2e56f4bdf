import re
from collections import Counter

import pytest
from cases import as_rows, corpus, documents, made_up_rows

from dialsense.llm import quality as Q

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


@pytest.mark.parametrize("made_up", [True, False])
def test_measures_equal_a_plain_count(spark, odd, made_up):
    docs = documents(spark, made_up_rows()) if made_up else corpus(spark, odd)
    judged = Q.judge_quality(docs)
    got = as_rows(judged, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == sorted(((r.doc_id, *expected(r.text)) for r in docs.collect()), key=repr)
    assert judged.where("base_failed AND kept").count() == 0


def test_most_labelled_documents_are_judged_right(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    judged = Q.document_quality(spark, sf001).where("NOT base_failed").select(
        "doc_id", "kept").join(labels, "doc_id")
    good = [r.kept for r in judged.where("quality = 1").collect()]
    bad = [r.kept for r in judged.where("quality = 0").collect()]
    assert sum(good) / len(good) > 0.97
    assert sum(bad) / len(bad) < 0.2


def test_expectation_maximisation_finds_the_accurate_rule():
    patterns = [((1, 1, 1), 70), ((-1, -1, -1), 20), ((1, 1, -1), 5), ((-1, -1, 1), 5)]
    _, accuracy = Q.fit_accuracies(patterns, 3)
    assert accuracy[0] > accuracy[2] and accuracy[1] > accuracy[2]
    assert Q.fit_accuracies([], 3)[0] == 0.8


def test_empty(spark):
    assert Q.judge_quality(documents(spark, [])).count() == 0
