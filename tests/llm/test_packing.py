import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from cases import corpus, documents, made_up_rows, prose

from dialsense.llm import packing as P


@pytest.mark.parametrize("made_up", [True, False])
def test_round_trip(spark, odd, made_up):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = documents(spark, made_up_rows()) if made_up else corpus(spark, odd)
    pieces = P.pack_documents(docs, path).collect()
    tokenizer = Tokenizer.from_file(path)
    want = sorted(np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
                  for r in docs.collect())
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length <= 4 * 4096
        found[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
        sequences[p.sequence_id].append((p.offset, p.length))
    total = sum(len(i) for v in found.values() for _, i in v)
    assert total == sum(map(len, want))
    once = [b"".join(i for _, i in sorted(v)) for v in found.values() if len({s for s, _ in v}) == len(v)]
    assert set(once) <= set(want)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096


def test_special_tokens_keep_their_ids():
    from tokenizers import Tokenizer

    # Made-up texts with special tokens, and with strings that only look like them.
    texts = ["end <|endoftext|> next", "<|ENDOFTEXT|>x", "a<|startoftext|>b.", "plain words.", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(P.default_tokenizer())
    found = [i.tolist() for i in P.WordTokenizer(P.default_tokenizer()).ids(texts)]
    assert found == [tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert 49407 in found[0] and 49407 not in found[1]


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 4097, 400)
    bins, offsets = P.first_fit_decreasing(lengths)
    used = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, u in enumerate(used) if u + lengths[i] <= 4096), len(used))
        if at == len(used):
            used.append(0)
        assert (bins[i], offsets[i]) == (at, used[at])
        used[at] += lengths[i]


def test_empty(spark):
    assert P.pack_documents(documents(spark, []), P.default_tokenizer()).count() == 0


def test_stretches_keep_the_order_and_copies_apart(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(P, "GROUP_BYTES", 20_000)
    # Every document is there twice, the second time right after the first.
    rows = [(i // 2, prose(i // 2, 40 + i % 90 // 2), "en", "a", i) for i in range(600)]
    documents(spark, rows).repartitionByRange(3, "n_chars").sortWithinPartitions("n_chars").write.parquet(str(tmp_path / "docs"))
    packed = P.pack_documents(spark.read.parquet(str(tmp_path / "docs")), P.default_tokenizer(), in_order=True).collect()
    assert len(packed) == len({(p.sequence_id, p.doc_id) for p in packed}) == 600
    stretches = defaultdict(set)
    for p in packed:
        stretches[p.stretch].add(p.doc_id)
    spans = [(min(s), max(s)) for _, s in sorted(stretches.items())]
    assert len(spans) > 5 and all(b <= c for (_, b), (c, _) in zip(spans, spans[1:]))
