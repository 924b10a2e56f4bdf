import hashlib
import re

import pytest
from cases import as_rows, corpus, documents, made_up_rows

from dialsense.llm import secret_scan as S

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

# Invented credentials.
SECRETS = [
    (50, "é password: hunter2hunter2, PASSWD=short then Token = 'abcdefg'", "en", "a", 1),
    (51, "AKIA" + "Z9" * 8 + " AKIA123 x" + "0f" * 14 + " \U0001f600 api_key=" + "ab" * 13, "en", "a", 1),
    (52, "secret=a secret=bcdefgh" * 300, "en", "a", 1),
    (53, "-----BEGIN RSA PRIVATE KEY----- ghp_" + "a1B2" * 9 + " KELVIN \u212aey pa\u017fsword=abcdefghi", "en", "a", 1),
]


def expected(text):
    text, spans = text or "", []
    for rank, (kind, pattern, group, least) in enumerate(
            (("assign", ASSIGN, 2, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
             ("hex", re.compile("[0-9a-f]+"), 0, 24))):
        spans += [(m.start(), rank, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    listed = ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(spans))
    return (*(sum(x[3] == k for x in spans) for k in ("assign", "access", "hex")),
            hashlib.sha256(listed.encode()).hexdigest())


@pytest.mark.parametrize("rows", [made_up_rows() + SECRETS, []])
def test_spans_equal_a_plain_search(spark, rows):
    got = as_rows(S.secret_report(documents(spark, rows)), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert got == sorted(((r[0], *expected(r[1])) for r in rows), key=repr)


def test_corpus_equals_a_plain_search(spark, odd):
    docs = corpus(spark, odd)
    got = as_rows(S.document_secrets(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
    assert got == sorted(((r.doc_id, *expected(r.text)) for r in docs.collect()), key=repr)


def test_every_match_holds_the_trigrams_of_its_rule():
    queries = {r.kind: S.trigram_query(r.pattern) for r in S.RULES}
    assert queries["hex"] == []
    assert frozenset({"aki", "kia"}) <= queries["access"][0]
    for name in ("password", "passwd", "secret", "token", "apikey", "api_key"):
        held = {name[i:i + 3] for i in range(len(name) - 2)}
        assert any(a <= held for a in queries["assign"])


def test_masking_leaves_other_text_and_columns(spark):
    docs = documents(spark, made_up_rows() + SECRETS)
    masked = S.mask_secrets(docs)
    assert masked.columns == docs.columns and masked.count() == docs.count()
    texts = {r.doc_id: r.text for r in masked.where("doc_id >= 50").collect()}
    assert texts[50] == "é [assign], PASSWD=short then [assign]'"
    assert "private_key" in texts[53] and "[github]" in texts[53]
    assert as_rows(masked.where("doc_id < 50"), "doc_id", "text") == as_rows(docs.where("doc_id < 50"), "doc_id", "text")
