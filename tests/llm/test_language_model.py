import math
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionflow.llm import language_model
from sessionflow.llm.staging import Staging
from tests.llm.corpus import WORD, documents, rows


def chain(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_split_contexts_score_as_whole_ones(spark, monkeypatch):
    scores = []
    for shard_pairs in (4_000_000, 3_000):
        monkeypatch.setattr(language_model, "_SHARD_PAIRS", shard_pairs)
        found = language_model.score_texts(documents(spark), Staging(spark, "scores"), F.col("doc_id") % 5 != 0).collect()
        scores.append({r.doc_id: r.score / r.n_tokens for r in found})
    assert scores[0] == pytest.approx(scores[1], rel=0.1)


@pytest.mark.parametrize("shard_pairs", [4_000_000, 3_000])
def test_scores_against_plain_counts(spark, shard_pairs, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_PAIRS", shard_pairs)
    got = {r.doc_id: r for r in language_model.score_texts(documents(spark), Staging(spark, "scores"), F.col("doc_id") % 5 != 0).collect()}
    counts = Counter(t for r in rows() if r[0] % 5 for t in chain(r[1]))
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows())
    held = [0.0, 0.0]
    for doc_id, text, *_ in rows():
        tokens, r = chain(text), got[doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in counts for t in tokens), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (n + v + 1)) for t in tokens))
        if doc_id % 5 == 0:
            held[0] += r.base_score
            held[1] += r.score
    assert held[1] > held[0]  # held-out texts repeat passages of others


def test_probabilities_of_a_context_add_up():
    rng = np.random.default_rng(2)
    context, word = rng.integers(0, 40, 5000).astype(np.uint64), rng.integers(0, 90, 5000).astype(np.uint64) ** np.uint64(3)
    with tempfile.TemporaryFile() as file:
        trie = language_model.ContextTrie(context, word, file)
        every = np.unique(word)
        for c in range(40):
            count, p, back_off = trie.look_up(np.full(every.size, c, np.uint64), every)
            assert count[0] == np.count_nonzero(context == c)
            assert language_model._plain(p).sum() + language_model._plain(back_off[:1])[0] == pytest.approx(1, abs=1e-3)
        assert trie.look_up(np.array([77], np.uint64), every[:1])[0][0] == 0


def test_elias_fano_finds_members_only():
    rng = np.random.default_rng(3)
    values = np.unique(rng.integers(0, 1 << 45, 3000).astype(np.uint64))
    with tempfile.TemporaryFile() as file:
        code = language_model.EliasFano(values, file)
        assert code.find(values).tolist() == list(range(values.size))
        others = np.setdiff1d(np.concatenate([values + np.uint64(1), np.array([0, 1 << 46], np.uint64)]), values)
        assert (code.find(others) == -1).all()


def test_small_batches_are_looked_up_together():
    runs = list(language_model._look_ups([700] * 3000))
    assert [a for a, _ in runs] == [0, *(b for _, b in runs[:-1])] and runs[-1][1] == 3000
    assert len(runs) == -(-3000 * 700 // language_model._LOOK_UP)


def test_no_documents(spark):
    assert language_model.score_texts(documents(spark, []), Staging(spark, "scores"), F.lit(True)).count() == 0
