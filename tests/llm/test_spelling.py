import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sessionflow.llm.spelling import letter_runs, spelling_forms
from sessionflow.llm.staging import Staging
from tests.llm.corpus import documents

CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def one_edit(a, b):
    """Whether a single inserted, deleted or replaced character separates two words, by trying each place."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    return any(a[:i] == b[:i] and a[i + (len(a) == len(b)):] == b[i + 1:] for i in range(len(b)))


def expected(texts):
    counts = Counter(w.translate(CAPITALS) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        out[w] = (best if best and counts[best] >= 2 * n else None, n, len(near))
    rows = {}
    for w, (form, n, n_near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows[w] = (form, root, n, n_near, counts[form] if form else None)
    return rows


def texts():
    """Made-up words with random edits, dense short words, doubled letters, accents, capitals and very long runs."""
    rng = random.Random(4)
    letters = "abé"
    out = [None, "", " 12 ", "x" * 70_000 + " " + "x" * 69_999, *["x" * 70_000] * 3, *["x" * 69_999 + " É"] * 7]
    stems = ["aaaaa", "aaaaaa", "abababab", "straße", "ÀÉÎõü", "internationalisation"] + ["".join(rng.choices(letters, k=rng.randint(5, 9))) for _ in range(60)]
    for _ in range(4000):
        w = stems[min(int(rng.paretovariate(0.5)), len(stems)) - 1]
        for _ in range(rng.choice([0, 0, 0, 1, 2])):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", rng.choice(letters), w[i] * 2]) + w[i + 1:]
        out.append(f"{w.upper() if rng.random() < 0.1 else w}, {w[:3]}")
    return out


@pytest.mark.parametrize("batch_rows", [10_000, 7])
def test_same_as_brute_force(spark, batch_rows):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, batch_rows)  # small batches cut blocks of words
    try:
        compare_with_brute_force(spark)
    finally:
        spark.conf.set(name, before)


def compare_with_brute_force(spark):
    data = [(i, t, None, None, None) for i, t in enumerate(texts())]
    runs = letter_runs(documents(spark, data).withColumn("n", F.lit(1)).withColumn("word", F.lit("clash")))
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_forms(runs, Staging(spark, "spelling")).collect()}
    want = expected([d[1] for d in data])
    assert got == want
    assert sum(form is not None for form, *_ in want.values()) > 30
    assert any(form != root for form, root, *_ in want.values() if form)


def test_no_words(spark):
    assert spelling_forms(letter_runs(documents(spark, [])), Staging(spark, "spelling")).count() == 0
