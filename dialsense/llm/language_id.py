"""Identify the language of texts by their characters.

A text becomes a TF-IDF vector of its character n-grams (one to three letters,
lower case, hashed into a fixed number of features). Document frequencies are
counted over all texts that may be learnt from. A multinomial logistic
regression is fitted on a bounded sample of labelled texts by
follow-the-regularised-leader, whose L1 penalty keeps the weights sparse, and a
temperature fitted on texts set aside makes its scores usable as probabilities.

A null text, or one without a letter, is `und` with score 0, and so is every
text when there is nothing to learn from. Whole texts are read, in pieces of a
million characters. Repeated rows are judged alike; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.functions.storage import new_work_dir
from dialsense.llm.text import read_table, small_batches

UNKNOWN = "und"
FEATURES = 1 << 14
ORDERS = (1, 2, 3)
#: Labelled texts that the classifier is fitted on, at most, in equal parts per language.
TRAINING_TEXTS = 3000
PIECE = 1 << 20


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def count_ngrams(text: str) -> np.ndarray:
    """Occurrences of each hashed n-gram in the whole text."""
    counts = np.zeros(FEATURES)
    text = f" {text.lower()} "
    for at in range(0, len(text), PIECE):
        part = text[at:at + PIECE + max(ORDERS) - 1].encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(part, "<u4")
        for n in ORDERS:
            starts = min(PIECE, len(codes) - n + 1)
            if starts <= 0:
                continue
            grams = np.full(starts, n, "u4")
            for i in range(n):
                grams = (grams ^ codes[i:i + starts]) * np.uint32(0x9E3779B1)
                grams ^= grams >> np.uint32(15)
            counts += np.bincount(grams % np.uint32(FEATURES), minlength=FEATURES)
    return counts


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each feature occurs."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = np.zeros(FEATURES, "i8"), 0
        for frame in frames:
            for text in frame["text"]:
                held += count_ngrams(text) > 0
                n += 1
        yield pd.DataFrame({"feature": np.arange(-1, FEATURES), "n": np.concatenate([[n], held])})

    with small_batches(texts.sparkSession):
        rows = (texts.select("text").mapInPandas(count, "feature int, n long")
                .groupBy("feature").agg(F.sum("n").alias("n")).collect())
    frequencies = np.zeros(FEATURES + 1)
    for row in rows:
        frequencies[row["feature"] + 1] = row["n"]
    return int(frequencies[0]), frequencies[1:]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, text: str) -> np.ndarray:
        v = count_ngrams(text) * self.idf
        return v / (np.linalg.norm(v) or 1.0)

    def sparse(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The features that a text has, and their values."""
        v = self.vector(text)
        at = np.flatnonzero(v)
        return at, v[at]

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        z = scores / self.temperature
        e = np.exp(z - z.max())
        return e / e.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(self.vector(text) @ self.weights)
        return self.languages[int(p.argmax())], float(p.max())


def fit_weights(model: LanguageModel, vectors: list[tuple], labels: list[int],
                passes: int = 3, alpha: float = 2.0, beta: float = 1.0,
                l1: float = 0.02, l2: float = 0.02) -> None:
    """Follow-the-regularised-leader with elastic-net penalties, one text at a time."""
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    for _ in range(passes):
        for (at, v), label in zip(vectors, labels):
            zs, ns = z[at], n[at]
            w = np.where(np.abs(zs) <= l1, 0.0,
                         (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))
            model.weights[at] = w
            error = model.probabilities(v @ w)
            error[label] -= 1
            g = v[:, None] * error
            z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
            n[at] = ns + g * g
    model.weights[:] = np.where(np.abs(z) <= l1, 0.0,
                                (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))


def fit_temperature(model: LanguageModel, vectors: list[tuple], labels: list[int]) -> None:
    """The temperature under which the set-aside labels are most likely."""
    scores = np.array([v @ model.weights[at] for at, v in vectors])

    def loss(t: float) -> float:
        z = scores / t
        top = z.max(axis=1, keepdims=True)
        return float((np.log(np.exp(z - top).sum(axis=1)) + top[:, 0] - z[np.arange(len(z)), labels]).sum())

    if len(scores):
        model.temperature = min(np.geomspace(0.05, 20, 120), key=loss)


def train(labelled: DataFrame) -> LanguageModel:
    """Fit on a DataFrame (text, lang); rows without a label or letter are ignored."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    n, frequencies = document_frequencies(labelled)
    languages = sorted(sizes)
    model = LanguageModel(languages, np.log((1 + n) / (1 + frequencies)) + 1,
                          np.zeros((FEATURES, len(languages))))
    if not languages:
        return model
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(min(1.0, TRAINING_TEXTS / len(sizes) / m)))
                         for k, m in sizes.items()])
    # A hash of the text picks the sample, so reruns fit the same model.
    dealt = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(dealt < share).limit(2 * TRAINING_TEXTS).collect()
    sample = sorted((r for r in sample if has_letter(r["text"])), key=lambda r: (hash_order(r["text"]), r["lang"]))
    vectors = [model.sparse(r["text"]) for r in sample]
    labels = [languages.index(r["lang"]) for r in sample]
    aside = len(sample) // 5
    fit_weights(model, vectors[aside:], labels[aside:])
    fit_temperature(model, vectors[:aside], labels[:aside])
    return model


def hash_order(text: str) -> int:
    """A fixed shuffle of texts."""
    return int(pd.util.hash_array(np.array([text], object))[0])


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """`docs` with lang_pred and score, from the text alone."""
    ship_with_udfs(__name__)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.withColumn("__language", identify("text"))
            .select(*[F.col(f"`{c}`") for c in docs.columns], "__language.lang_pred", "__language.score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_on_documents(docs: DataFrame) -> LanguageModel:
    ship_with_udfs(__name__)
    return train(docs.where(~held_out(F.col("doc_id"))))


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of `docs` whose language is recognised with at least that score.

    The classifier learns from the same documents' labels. Without any label
    there is nothing to tell languages apart by, and all rows are kept. The kept
    rows are written to the shared checkpoint folder, a few texts at a time.
    """
    model = fit_on_documents(docs)
    if not model.languages:
        return docs
    judged = predict(docs.select(F.struct("*").alias("doc"), "text"), model)
    known = judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("doc.*")
    path = new_work_dir(docs.sparkSession, "known-languages")
    with small_batches(docs.sparkSession):
        known.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document of the corpus."""
    docs = read_table(spark, source_dir, "documents")
    return predict(docs.select("doc_id", "text"), fit_on_documents(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
