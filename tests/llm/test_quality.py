from collections import Counter

from sessionflow.llm.quality import judge
from sessionflow.llm.staging import Staging
from tests.llm.corpus import WORD, documents, rows


def measures(text):
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(spark):
    junk = "\n".join(["zz | qq ## %%"] * 3 + [" ".join(f"x{i}|" for i in range(40)), "a\tb\x0bc\rd", "\t"])
    data = [*rows(), (5001, junk, None, None, None), (5002, " ".join(f"|{i}*" for i in range(300)), None, None, None)]
    trusted = spark.createDataFrame([(r[0],) for r in rows() if r[0] % 2], "doc_id bigint")
    got = {r.doc_id: r for r in judge(documents(spark, data), trusted, Staging(spark, "quality")).collect()}
    assert len(got) == len(data)
    for doc_id, text, *_ in data:
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures(text or ""), doc_id
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)
    assert not got[5002].base_failed and not got[5002].kept
    assert all(got[r[0]].kept or got[r[0]].base_failed for r in rows() if r[0] % 2)


def test_nothing_trusted_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id bigint")
    assert all(r.kept != r.base_failed for r in judge(documents(spark), none, Staging(spark, "quality")).collect())
    assert judge(documents(spark, []), none, Staging(spark, "quality")).count() == 0
