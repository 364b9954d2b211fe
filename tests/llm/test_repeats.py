from collections import defaultdict

import pytest

from sessionflow.llm import repeats
from sessionflow.llm.staging import Staging
from tests.llm.corpus import documents, rows, sentence


def expected(data, length, keep_first):
    texts = {r[0]: (r[1] or "").encode() for r in data}
    seen = defaultdict(list)
    for i in sorted(texts):
        for p in range(len(texts[i]) - length + 1):
            seen[texts[i][p:p + length]].append((i, p))
    gone = {i: bytearray(len(t)) for i, t in texts.items()}
    for places in seen.values():
        for i, p in places[1:] if keep_first else places if len(places) > 1 else ():
            gone[i][p:p + length] = b"\1" * length
    return {i: bytes(b for b, g in zip(t, gone[i]) if not g) for i, t in texts.items()}


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("most_pieces", [256, 2])
def test_same_as_brute_force(spark, keep_first, most_pieces, monkeypatch):
    import random
    monkeypatch.setattr(repeats, "_PIECES", most_pieces)
    rng = random.Random(1)
    quote = sentence(rng, 70)
    data = [r for r in rows() if len(r[1] or "") < 20000]
    data += [(9000 + i, f"{sentence(rng, 30)} {quote} {sentence(rng, 30)}", None, None, None) for i in range(20)]
    data += [(9100, "ab" * 700, None, None, None), (9101, "é" * 333, None, None, None), (9102, "x" * 400, None, None, None), (9103, "x" * 399, None, None, None)]
    got = repeats.remove_repeats(documents(spark, data), Staging(spark, "repeats"), 400, keep_first).collect()
    want = expected(data, 400, keep_first)
    assert len(got) == len(want)
    for r in got:
        assert bytes(r.kept) == want[r.doc_id], r.doc_id
        assert r.n_bytes - sum(s.end - s.start for s in r.removed) == len(r.kept)


def test_no_documents(spark):
    assert repeats.remove_repeats(documents(spark, []), Staging(spark, "repeats")).count() == 0
