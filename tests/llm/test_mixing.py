from collections import defaultdict

from sessionflow.llm.mixing import mix_sources
from sessionflow.llm.staging import Staging
from tests.llm.corpus import WORD, documents, rows


def wanted(sizes):
    """Targets by repeated resharing of what passes twice a source's words."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(order)
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return target


def test_sources_meet_their_targets(spark):
    mixed = mix_sources(documents(spark), Staging(spark, "mixing")).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, text, _, source, _ in rows():
        sizes[source] += len(WORD.findall(text or ""))
    for r in mixed:
        taken[r.source] += r.copies * r.size
        assert 0 <= r.copies <= 2 and r.source_size == sizes[r.source]
    assert len({r.doc_id for r in mixed}) == len(mixed) == len(rows())
    target = wanted(sizes)
    for r in mixed:
        assert abs(r.target - target[r.source]) < 1e-3
    for source, words in taken.items():
        assert abs(words - target[source]) < 0.02 * target[source] + 5, source
    again = mix_sources(documents(spark).repartition(5), Staging(spark, "mixing")).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))


def test_no_words_and_no_documents(spark):
    blank = mix_sources(documents(spark, [(1, None, None, None, None), (2, " ", None, "a", 3)]), Staging(spark, "mixing")).collect()
    assert sorted((r.doc_id, r.size, r.copies) for r in blank) == [(1, 0, 1), (2, 0, 1)]
    assert mix_sources(documents(spark, []), Staging(spark, "mixing")).count() == 0
