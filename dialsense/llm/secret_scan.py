"""Find credentials in texts through a trigram index.

Every rule is a regular expression. From it the scan derives which trigrams
(three consecutive characters, lower case) a matching text must hold: a set of
alternatives, each a set of trigrams that must all occur. An inverted index
lists the documents of each such trigram; intersecting its postings leaves the
candidates, and only those are searched with the expression itself. A rule
without mandatory trigrams, such as a long run of hex digits, reads every text.

Results do not depend on the index, only the work does: a candidate that does
not match is dropped by the search, and no matching text lacks the trigrams.

Null and empty texts hold no secrets and keep their row. Rows that share a
doc_id are searched separately, each with its own text. An empty table gives
an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as rx
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.llm.text import read_table, running_sums


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches whose judged group is long enough count."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign",
               r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: Public formats of tokens and keys.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

RULES = BASE_RULES + FORMAT_RULES

_GAP = "\0"
_MOST_FORMS = 512


def _literal_forms(tokens) -> set[str]:
    """Literal skeletons of a parsed expression; a gap stands for anything."""
    forms = {""}
    for op, arg in tokens:
        if op is rx.LITERAL:
            options = {chr(arg).lower()}
        elif op is rx.SUBPATTERN:
            options = _literal_forms(arg[-1])
        elif op is rx.BRANCH:
            options = set().union(*(_literal_forms(b) for b in arg[1]))
        elif op is rx.IN and len(arg) <= 6 and all(k is rx.LITERAL for k, _ in arg):
            options = {chr(c).lower() for _, c in arg}
        elif op in (rx.MAX_REPEAT, rx.MIN_REPEAT):
            least, most, body = arg
            inner = _literal_forms(body)
            if most == 1:
                options = inner if least else inner | {""}
            else:
                options = {f + _GAP for f in inner} if least else {_GAP}
        elif op is rx.AT:
            options = {""}
        else:
            options = {_GAP}
        if len(forms) * len(options) > _MOST_FORMS:
            options = {_GAP}
        forms = {a + b for a in forms for b in options}
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of mandatory trigrams; none if the rule must read every text."""
    alternatives = {
        frozenset(form[i:i + 3] for i in range(len(form) - 2) if _GAP not in form[i:i + 3])
        for form in _literal_forms(_parser.parse(pattern))}
    if frozenset() in alternatives:
        return []
    return sorted((a for a in alternatives if not any(b < a for b in alternatives)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of the given trigrams: one row (trigram, doc_id) per document."""
    folded = docs.select("doc_id", F.lower("text").alias("folded"))
    held = F.array_compact(F.array(
        *[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in trigrams]))
    return folded.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """(doc_id, kinds): documents whose trigrams satisfy a rule's query.

    Postings are intersected as bitmaps: each trigram of an alternative has a
    bit, and a document is a candidate when all bits of an alternative are set.
    """
    wanted = [(r.kind, n, t, 1 << bit, (1 << len(alternative)) - 1)
              for r in rules for n, alternative in enumerate(trigram_query(r.pattern))
              for bit, t in enumerate(sorted(alternative))]
    query = docs.sparkSession.createDataFrame(
        wanted, "kind string, alternative int, trigram string, bit long, all_bits long")
    postings = trigram_postings(docs, sorted({w[2] for w in wanted}))
    return (postings.join(F.broadcast(query), "trigram")
            .groupBy("doc_id", "kind", "alternative", "all_bits")
            .agg(F.bit_or("bit").alias("bits"))
            .where("bits = all_bits")
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, rank, end, kind>>."""
    pattern = F.lit(rule.pattern)
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(hits))
    ends = running_sums(F.zip_with(
        gaps, hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("long")))
    placed = F.zip_with(ends, hits, lambda end, hit: F.struct(
        (end - F.length(hit)).alias("start"), F.lit(rank).alias("rank"),
        end.alias("end"), F.lit(rule.kind).alias("kind")))
    return F.array_compact(F.zip_with(
        placed, judged, lambda span, part: F.when(F.length(part) >= rule.min_length, span)))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """All columns of `docs` in a struct `doc`, and `secrets`, the sorted spans.

    Spans are in code points, the end exclusive, sorted by start and then by
    the order of the rules.
    """
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>")
    found = candidates(docs.select("doc_id", "text"), rules).select(
        F.col("doc_id").alias("candidate_id"), "kinds")
    joined = docs.select(F.struct("*").alias("doc")).join(
        found.hint("shuffle_hash"), F.col("doc.doc_id").eqNullSafe(F.col("candidate_id")), "left")
    text = F.col("doc.text")
    parts = []
    for rank, rule in enumerate(rules):
        matches = text.rlike(rule.pattern)
        if trigram_query(rule.pattern):
            matches = F.array_contains("kinds", rule.kind) & matches
        parts.append(F.when(matches, _spans(text, rule, rank)).otherwise(none))
    return joined.select("doc", F.array_sort(F.concat(*parts)).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: number of secrets per base kind, their digest, and all spans."""
    secrets = F.col("secrets")

    def n(kind: str) -> Column:
        return F.size(F.filter(secrets, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(secrets, lambda s: s["rank"] < len(BASE_RULES))
    return find_secrets(docs.select("doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), *[n(r.kind) for r in BASE_RULES],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(secrets).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """`docs` with every secret replaced by the name of its kind in brackets.

    Overlapping secrets are masked as one, under the first one's kind.
    """
    text, secrets = F.col("doc.text"), F.col("secrets")
    done = F.aggregate(
        secrets,
        F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s.end).alias("at"),
            F.when(s.start >= acc["at"], F.concat(acc.parts, F.array(
                F.substring(text, acc["at"].cast("int") + 1, (s.start - acc["at"]).cast("int")),
                F.concat(F.lit("["), s.kind, F.lit("]"))))).otherwise(acc.parts).alias("parts")),
        lambda acc: F.concat(F.array_join(acc.parts, ""),
                             F.substring(text, acc["at"].cast("int") + 1, F.length(text))))
    masked = F.when(F.size(secrets) > 0, done).otherwise(text)
    return find_secrets(docs).select(
        *[(masked if c == "text" else F.col("doc").getField(c)).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document of the corpus."""
    return secret_report(read_table(spark, source_dir, "documents"))
