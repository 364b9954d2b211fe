import hashlib
import random
import re

import numpy as np

from pyspark.sql import functions as F

from sessionflow.llm.infilling import WaveletMatrix, fill_in_middle, restored
from tests.llm.corpus import documents, rows

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text, percent=50):
    """The same cuts in plain Python."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(t) for t in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_same_as_plain_python_and_back(spark):
    odd = ["é", " ", "\n\n", "日本 語\t\U0001F600 ", "ends in blank ", "a b c", "has <P> in it", "< P>", "<S", "a<", "x" * 300_000 + " y" * 300_000]
    data = rows() + [(5000 + i, t, None, None, None) for i, t in enumerate(odd * 8)]
    made = fill_in_middle(documents(spark, data).withColumn("form", F.lit("other")).withColumn("cut", F.lit(1)), percent=90)
    got = {r.doc_id: r for r in made.withColumn("back", restored("output", "form")).collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        r = got[doc_id]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(doc_id, text, 90)
        assert r.back == (text or "")
    assert {"plain", "spm", "psm"} == {r.form for r in got.values()}


def test_repeated_ids_and_no_documents(spark):
    twice = [(1, "one two three", None, None, None), (1, "four", None, None, None)]
    assert sorted(r.n for r in fill_in_middle(documents(spark, twice)).collect()) == [1, 3]
    assert fill_in_middle(documents(spark, [])).count() == 0


def test_ranks():
    numbers = np.array(random.Random(1).choices(range(8), k=1000), np.uint8)
    matrix = WaveletMatrix(numbers, 3)
    at = np.arange(1001)
    for n in range(8):
        assert matrix.rank(n, at).tolist() == [0, *np.cumsum(numbers == n).tolist()]
    assert matrix.count((1, 6), np.array([1000])).tolist() == [int(np.isin(numbers, (1, 6)).sum())]
