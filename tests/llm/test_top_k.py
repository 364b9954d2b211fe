import math
import random

from sessionflow.llm.top_k import quantise, top_k


def vectors():
    rng = random.Random(5)
    data = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(900)]
    data += [(900 + i, data[i % 7][1]) for i in range(60)]  # ties
    data += [(1000, None), (1001, [0.1, None]), (1002, [math.nan] * 16), (1003, [math.inf] * 16), (1004, []), (1005, [0.5])]
    return data


def test_same_as_brute_force(spark):
    df = quantise(spark.createDataFrame(vectors(), "key int, vector array<float>"), "key", "vector", 64)
    whole = {r.id: r.v for r in df.collect()}
    assert not {1000, 1001, 1002, 1003} & set(whole)
    got = {}
    for r in top_k(df.filter("id % 20 = 0"), df, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((-r.score, r.id))
    assert set(got) == {i for i in whole if i % 20 == 0}
    for query, found in got.items():
        best = sorted((-sum(a * b for a, b in zip(whole[query], v)), i) for i, v in whole.items() if i != query)[:20]
        assert found == best


def test_few_or_no_rows(spark):
    df = quantise(spark.createDataFrame([(0, [1.0]), (1, [2.0])], "key int, vector array<float>"), "key", "vector", 64)
    assert [(r.query_id, r.rank, r.id) for r in top_k(df.filter("id = 0"), df, 20).collect()] == [(0, 1, 1)]
    assert top_k(df.filter("id > 5"), df.filter("id > 5"), 20).count() == 0
