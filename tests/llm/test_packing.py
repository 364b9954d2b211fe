import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from sessionflow.llm import packing
from sessionflow.llm.staging import Staging
from tests.llm.corpus import documents, rows


def test_every_token_once_and_little_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "_SHARD_TOKENS", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack(documents(spark), Staging(spark, "packing"), path).collect()
    plain, docs, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for doc_id, text, *_ in rows():
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        parts = sorted(docs[doc_id], key=lambda p: p.start)
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        assert np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist() == ids
        assert all(p.doc_tokens == len(ids) for p in parts)
    total = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts]])[:-1].tolist()
        total += sum(p.length for p in parts)
        assert sum(p.length for p in parts) <= 1024
    assert len(sequences) <= total / 1024 + total / 20_000 + 1


def test_windows_prefer_lexical_neighbours():
    rng = np.random.default_rng(1)
    topics = [rng.integers(a, a + 50, 100) for a in (0, 1000, 2000) for _ in range(4)]
    windows = list(packing.fill_windows(topics, 400))
    assert all(len({i // 4 for i, _, _ in w}) == 1 for w in windows) and len(windows) == 3


def test_words_weigh_by_the_whole_corpus(spark):
    # Nearly all texts here share the words 0 to 49, which few texts elsewhere have.
    rng = np.random.default_rng(2)
    rare, common = np.arange(50), np.arange(100, 150)
    near = [rng.permutation(np.concatenate([rare, common])) for _ in range(4)]
    far = [rng.permutation(np.concatenate([np.arange(a, a + 50), common])) for a in (200, 300)]
    here, elsewhere = [near[0], far[0], far[1], *near[1:]], [np.concatenate([np.arange(a, a + 50), common]) for a in range(1000, 5000, 100)]
    table = spark.createDataFrame([(t.size, bytearray(t.astype("<u2").tobytes())) for t in [*here, *elsewhere]], "doc_tokens bigint, ids binary")
    corpus = packing.corpus_frequencies(table, 400)
    assert (corpus.texts, corpus.mean_size) == (46, 100)
    assert corpus.holders[[0, 100, 200, 1000]].tolist() == [4, 46, 1, 1]
    assert {i for i, _, _ in next(packing.fill_windows(here, 400, corpus))} == {0, 3, 4, 5}


def test_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert packing.pack(documents(spark, []), Staging(spark, "packing"), path).count() == 0
