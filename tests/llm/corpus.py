"""Small document tables made up for the tests, with odd rows, and plain-Python helpers to check results."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def sentence(rng, words, size=2000):
    return " ".join(f"w{int(rng.paretovariate(0.6)) % size}" for _ in range(words))


def rows(seed=3, count=120):
    """Random texts with nulls, blanks, repeated texts and lines, near copies, and one very long text."""
    rng = random.Random(seed)
    shared = sentence(rng, 90)
    texts = [None, "", " \t\n ", "one", "two words", "Ünïcode ß 日本語 \U0001F600 x", sentence(rng, 6000), "a b c d e a b c d e a b c d e"]
    while len(texts) < count:
        kind = rng.random()
        text = "\n".join(sentence(rng, rng.randint(1, 40)) for _ in range(rng.randint(1, 6)))
        if kind < 0.2:
            text = rng.choice(texts[6:])
        elif kind < 0.4:
            words = (rng.choice(texts[6:]) or "x").split(" ")
            words[rng.randrange(len(words))] = "edit"
            text = " ".join(words)
        elif kind < 0.5:
            text += "\n" + shared + "\n" + sentence(rng, 20)
        texts.append(text)
    return [(7 * i, t, None if i % 11 == 5 else "en", None if i % 13 == 4 else f"s{min(i % 7, 3)}", None if i % 5 else 1)
            for i, t in enumerate(texts)]


def documents(spark, data=None):
    return spark.createDataFrame(rows() if data is None else data, COLUMNS)
