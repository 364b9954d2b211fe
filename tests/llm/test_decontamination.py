import random
import re

import pytest
from pyspark.sql import functions as F

from sessionflow.llm import decontamination
from sessionflow.llm.decontamination import find_passages, remove_passages
from tests.llm.corpus import documents, rows, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_list(text):
    return WORD.findall((text or "").translate(CAPITALS))


def expected(texts, items):
    """Words, covered word places and items of each text, by trying every window everywhere."""
    windows = {}
    for item, text in items:
        found = word_list(text)
        for i in range(max(len(found) - 9, 1 if found else 0)):
            windows.setdefault(tuple(found[i:i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for doc, text in texts:
        found, hit, which = word_list(text), set(), set()
        for size in sizes:
            for i in range(len(found) - size + 1):
                of = windows.get(tuple(found[i:i + size]))
                if of:
                    hit |= set(range(i, i + size))
                    which |= of
        out[doc] = (len(found), len(hit), sorted(map(str, which - {None})))
    return out


def corpus():
    """Items of every length, and texts that quote them whole, in part, in other case and across punctuation."""
    rng = random.Random(8)
    items = [(i, sentence(rng, rng.randint(1, 40), 400)) for i in range(60)]
    items += [(60, items[7][1]), (61, None), (62, " .,! "), (63, "Ünï-code ß"), (7, items[7][1]), (None, sentence(rng, 15)), (64, "z " * 30)]
    data = rows()
    for i in range(80):
        text = items[rng.randrange(len(items))][1] or ""
        pieces = text.split(" ")
        cut = rng.randrange(len(pieces))
        quoted = rng.choice([text, text.upper(), ", ".join(pieces), " ".join(pieces[cut:cut + 12])])
        data.append((9000 + i, f"{sentence(rng, 12)}\n«{quoted}»; {sentence(rng, 3)}", None, None, None))
    data.append((9999, "z " * 5000 + items[3][1], None, None, None))
    return data, items


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_same_as_brute_force_in_one_or_several_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    data, items = corpus()
    found = find_passages(documents(spark, data).withColumn("spans", F.lit(1)), spark.createDataFrame(items, "item_id bigint, text string"))
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    want = expected([d[:2] for d in data], items)
    assert got == want
    assert sum(n > 0 for _, n, _ in want.values()) > 60


def test_removal(spark):
    data = [(1, "é keep this. One two three four five six seven eight nine ten eleven! and this", "en", "a", 5), (2, "clean text", "en", "b", None), (3, None, None, None, None),
            (4, "ONE two three four five six seven eight nine ten eleven", None, None, None)]
    docs = documents(spark, data).withColumns({"id": F.lit(7), "spans": F.lit("kept")})
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "item_id bigint, text string")
    found = find_passages(docs, items)
    left = remove_passages(docs, found)
    assert left.columns == docs.columns
    assert {r.doc_id: (r.text, r.id, r.spans) for r in left.collect()} == {
        1: ("é keep this. ! and this", 7, "kept"), 2: ("clean text", 7, "kept"), 3: (None, 7, "kept"), 4: ("", 7, "kept")}
    assert sorted(r.doc_id for r in remove_passages(docs, found, whole_documents=True).collect()) == [2, 3]


def test_no_documents_or_items(spark):
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert find_passages(documents(spark, []), items).count() == 0
    assert {r.n_hit for r in find_passages(documents(spark), items).collect()} == {0}
