import zlib
from types import SimpleNamespace

import pandas as pd
from cases import corpus, documents, made_up_rows
from pyspark.sql import functions as F

from dialsense.llm import language_id as L


def test_held_out_accuracy(spark, sf001):
    rows = L.document_languages(spark, sf001).collect()
    lang = {r.doc_id: r.lang for r in corpus(spark, sf001).collect()}
    assert len(rows) == len(lang)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    tested = [r for r in rows if r.held_out and lang[r.doc_id]]
    assert sum(r.lang_pred == lang[r.doc_id] for r in tested) / len(tested) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_unreadable_texts_are_undetermined(spark):
    docs = documents(spark, made_up_rows())
    judged = L.predict(docs, L.fit_on_documents(docs)).select("text", "lang_pred").collect()
    for text, lang in judged:
        assert (lang == "und") == (not any(map(str.isalpha, text or "")))


def test_nothing_to_learn_from(spark):
    none = documents(spark, [])
    assert L.predict(none, L.fit_on_documents(none)).count() == 0
    unlabelled = documents(spark, [(1, "words", None, None, None)])
    assert L.predict(unlabelled, L.fit_on_documents(unlabelled)).first().lang_pred == "und"
    assert L.keep_known_languages(unlabelled).count() == 1


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = "the quick brown fox " * 50
    whole = L.count_ngrams(text)
    monkeypatch.setattr(L, "PIECE", 37)
    assert (L.count_ngrams(text) == whole).all()


def test_texts_are_judged_a_few_at_a_time(spark, monkeypatch):
    def together(docs, model):
        """Scores that tell how many characters a worker got at once."""

        @F.pandas_udf("double")
        def size(texts: pd.Series) -> pd.Series:
            return pd.Series([float(texts.str.len().sum())] * len(texts))

        return docs.withColumn("lang_pred", F.lit("en")).withColumn("score", size("text"))

    monkeypatch.setattr(L, "fit_on_documents", lambda docs: SimpleNamespace(languages=["en"]))
    monkeypatch.setattr(L, "predict", together)
    # 40 made-up texts of 1 MB.
    docs = spark.range(0, 40, 1, 1).select("id", F.repeat(F.lit("ab "), 350_000).alias("text"))
    assert L.keep_known_languages(docs, least_score=1_000_000).count() == 40
    assert L.keep_known_languages(docs, least_score=5_000_000).count() == 0
