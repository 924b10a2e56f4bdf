import random
import re
from collections import Counter

import pytest
from cases import as_rows, corpus, documents, made_up_rows

from dialsense.llm import phrases as P


def expected(rows, least, most=2000):
    f, total, found = Counter(), Counter(), []
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    longer = Counter()
    for (lang, *w), a in f.items():
        if len(w) == 3 and a >= least:
            for inner in (w[:2], w[1:]):
                longer[(lang, *inner)] = max(longer[(lang, *inner)], a)
    for (lang, *w), a in f.items():
        if len(w) > 1 and a >= least and 100 * longer[(lang, *w)] < 50 * a:
            parts = [(f[(lang, *w[:k])], f[(lang, *w[k:])]) for k in range(1, len(w))]
            score, _, (left, right) = min((10**6 * a * a // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
            found.append((lang, -score, -a, " ".join(w).encode(), left, right))
    ranks = Counter()
    for lang, score, a, phrase, left, right in sorted(found):
        ranks[lang] += 1
        if ranks[lang] <= most:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, total[lang], -score


COLUMNS = ("lang", "rank", "phrase", "a", "l", "r", "n", "score")


@pytest.mark.parametrize("sizes", [(16 << 20, 8 << 20), (3000, 5000)])
def test_equals_plain_counting(spark, odd, monkeypatch, sizes):
    monkeypatch.setattr(P, "STRETCH_BYTES", sizes[0])
    monkeypatch.setattr(P, "RANGE_BYTES", sizes[1])
    r = random.Random(7)
    few = [(i, "".join(r.choice(["a ", "B ", "é\t", "c. ", "d", "\r\n", "of the ", "  "]) for _ in range(80)), "x", None, 0)
           for i in range(200)]
    for docs, least in ((documents(spark, made_up_rows() + few), 2), (documents(spark, few), 10)):
        found = P.best_phrases(P.phrases(docs, least))
        want = sorted(expected([(r.text, r.lang) for r in docs.collect()], least), key=repr)
        assert want and as_rows(found, *COLUMNS) == want


def test_corpus_and_limit(spark, odd):
    docs = corpus(spark, odd)
    want = sorted(expected([(r.text, r.lang) for r in docs.collect()], 10, 50), key=repr)
    assert as_rows(P.best_phrases(P.phrases(docs), 50), *COLUMNS) == want


def test_empty(spark):
    assert P.best_phrases(P.phrases(documents(spark, []))).count() == 0
