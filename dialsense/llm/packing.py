"""Pack documents into training sequences of fixed length with little padding.

Texts are cut into token ids, each followed by an end id. Whole sequences are
cut from long documents first; what remains of each document is packed by
first-fit decreasing: pieces from long to short, each into the first open
sequence with room. A tournament tree over the free space of the open
sequences finds that one in logarithmic time. Documents are dealt into groups
of a bounded size, and every group is packed on its own, so groups run in
parallel and no task grows with the corpus. Groups are random, or stretches of
a corpus that lies in training order: a column then says which stretch a
sequence belongs to, and sequences by stretch keep the order.

A null or empty text is a single end id. Repeated rows are packed each for
itself, never two of them into one sequence. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import compress
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialsense.functions.shipping import ship_with_udfs
from dialsense.llm.text import read_table

SEQUENCE = 4096
END_ID = 2
#: Bytes of text that are packed together; a token has at least one.
GROUP_BYTES = 16 << 20
#: Distinct words whose ids a task remembers; beyond it the memory starts anew.
KNOWN_WORDS = 400_000
#: Texts whose new words are tokenised at once.
TEXTS_TOGETHER = 200

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, stretch string"


#: Punctuation that ends a word after a Latin letter is a token of its own; parting it leaves fewer distinct words.
_MARK = rb"[!-&(-/:-@\[-`{-~]"
_CLOSING = re.compile(_MARK + rb"(?:(?<=[a-z].)|(?<=\xc3[\x9f-\xb6\xb8-\xbf].))" + _MARK + rb"*(?=[ \n]|\Z)")
#: Words that are tokenised as they are, once in lower case.
_LATIN = re.compile("[a-zÀ-ÖØ-öø-ÿ]+")
#: Words joined into one call of the tokenizer.
WORDS_TOGETHER = 200


class WordTokenizer:
    """Ids of texts by a tokenizer that ignores case, joins nothing across white space and marks word ends.

    Words recur, so the ids of each distinct word are computed once. Words of
    Latin letters need no normalising or parting; many go through the
    tokenizer together and are told apart by the marked word ends. Special
    tokens are found before case is ignored and words are parted, so a text
    that may hold one goes through the tokenizer as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.plain = Tokenizer.from_file(path)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self.plain.model.end_of_word_suffix
        self.ends_word = np.zeros(self.plain.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.plain.get_vocab().items() if token.endswith(suffix)]] = True
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        """Remember the ids of new words."""
        texts = [w.decode("utf-8", "replace") for w in words]
        latin = [bool(_LATIN.fullmatch(t)) for t in texts]
        plain = [t.lower() for t in compress(texts, latin)]
        other = [not x for x in latin]
        encoded = self.tokenizer.encode_batch_fast(list(compress(texts, other)), add_special_tokens=False)
        self.known.update((w, pack("<%dI" % len(i), *i))
                          for w, i in zip(compress(words, other), (e.ids for e in encoded)))
        if plain:
            joined = [" ".join(plain[at:at + WORDS_TOGETHER]) for at in range(0, len(plain), WORDS_TOGETHER)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in
                                  self.plain.encode_batch_fast(joined, add_special_tokens=False)])
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            data = ids.tobytes()
            self.known.update((w, data[start:end]) for w, start, end in
                              zip(compress(words, latin), [0, *ends], ends))

    def ids(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Little-endian unsigned 32-bit ids of each text, with the end id."""
        lower = [(t or "").encode("utf-8", "surrogatepass").lower() for t in texts]
        whole = [any(token in t for token in self.special) for t in lower]
        split = [[] if w else _CLOSING.sub(rb" \g<0>", t).split() for t, w in zip(lower, whole)]
        words = set().union(*split)
        if len(self.known) + len(words) > KNOWN_WORDS:
            self.known.clear()
        self.learn(list(words.difference(self.known)))
        for text, is_whole, words_of_text in zip(texts, whole, split):
            if is_whole:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids + [END_ID], "<u4")
            else:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, words_of_text))
                                    + END_ID.to_bytes(4, "little"), "<u4")


def cut_pieces(docs: DataFrame, tokenizer_path: str, keep_ids: bool, in_order: bool = False) -> DataFrame:
    """Token pieces of at most one sequence, as in PIECES; `ids` is null unless kept.

    With `in_order`, `docs` must be read from files that lie in order. A stretch
    is then named for its file and first row, so names sort as the corpus does.
    """
    ship_with_udfs(__name__)

    def stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Name each row's stretch; a new one begins with a file or once enough text is in the last."""
        file, name, size = None, None, 0
        for frame in frames:
            names = []
            for at, row, text in zip(frame["file_name"], frame["row_index"], frame["text"]):
                if at != file or size >= GROUP_BYTES:
                    file, name, size = at, f"{at}:{row:012d}", 0
                size += len(text or "")
                names.append(name)
            yield frame.assign(stretch=names)

    def tokenize(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = WordTokenizer(tokenizer_path)
        frames = stretches(frames) if in_order else (f.assign(stretch=None) for f in frames)
        parts = (frame[at:at + TEXTS_TOGETHER] for frame in frames for at in range(0, len(frame), TEXTS_TOGETHER))
        for frame in parts:
            rows = []
            for doc_id, stretch, ids in zip(frame["doc_id"], frame["stretch"], tokenizer.ids(list(frame["text"]))):
                for start in range(0, len(ids), SEQUENCE):
                    part = ids[start:start + SEQUENCE].tobytes()
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), len(ids),
                                 part if keep_ids else None, stretch))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", "stretch"]
                               ).astype({"doc_id": "Int64"})

    place = ["_metadata.file_name", "_metadata.row_index"] if in_order else []
    return docs.select("doc_id", "text", *place).mapInPandas(tokenize, PIECES)


def first_fit_decreasing(lengths: np.ndarray, room: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every piece, longest first, each into the first bin with room.

    `best[i]` of the tree is the most free space below node i; following the
    left child while it has enough leads to the first fitting bin.
    """
    leaves = 1 << max(0, (len(lengths) - 1).bit_length())
    best = [room] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if best[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, room - best[node]
        best[node] -= need
        while node > 1:
            node //= 2
            best[node] = max(best[2 * node], best[2 * node + 1])
    return bins, offsets


def pack_apart(copies: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bins and offsets such that pieces of different copy numbers share no bin."""
    bins, offsets, used = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8"), 0
    for copy in np.unique(copies):
        own = copies == copy
        found, offsets[own] = first_fit_decreasing(lengths[own])
        bins[own] = found + used
        used += int(found.max()) + 1
    return bins, offsets


def fill_sequences(pieces: DataFrame, groups: int) -> DataFrame:
    """`pieces` with sequence_id and offset, packed by stretch, or in random groups where there is none."""

    def pack_group(frame: pd.DataFrame) -> pd.DataFrame:
        piece = ["doc_id", "start", "ids_crc32"]
        frame = frame.sort_values(piece, ignore_index=True)
        copies = frame.groupby(piece, dropna=False).cumcount().to_numpy()
        frame["bin"], frame["offset"] = pack_apart(copies, frame["length"].to_numpy())
        return frame.astype({"doc_id": "Int64"})

    dealt = pieces.withColumn("grp", F.when(F.col("stretch").isNull(), F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))))
    packed = dealt.groupBy("stretch", "grp").applyInPandas(pack_group, f"{PIECES}, grp long, bin long, offset long")
    # A stretch has no number of its own; its sequences are named by a hash.
    sequence = F.coalesce(F.shiftleft("grp", 32) + F.col("bin"), F.xxhash64("stretch", "bin"))
    return packed.withColumn("sequence_id", sequence).drop("grp", "bin")


def pack_documents(docs: DataFrame, tokenizer_path: str, keep_ids: bool = True, in_order: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    groups = 1
    if not in_order:
        groups = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // GROUP_BYTES)
    return fill_sequences(cut_pieces(docs, tokenizer_path, keep_ids, in_order), groups)


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of the corpus lies in the training sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"), default_tokenizer(), keep_ids=False).drop("ids", "stretch")
