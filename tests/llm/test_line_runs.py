from pyspark.sql import functions as F

from sessionflow.llm.line_runs import delete_repeated_lines
from sessionflow.llm.staging import Staging
from tests.llm.corpus import WORD, documents, rows


def expected(data, least, words=50):
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(data, key=lambda r: r[0]):
        lines = (text or "").split("\n")
        worded = [i for i, x in enumerate(lines) if WORD.search(x)]
        gone = set()
        for length in range(1, least + 1):
            for k in range(len(worded) - length + 1):
                run = tuple(lines[i] for i in worded[k:k + length])
                if length < least and sum(len(WORD.findall(x)) for x in run) < words:
                    continue
                if run in seen:
                    gone.update(worded[k:k + length])
                seen.add(run)
        out[doc_id] = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_same_as_brute_force(spark):
    data = rows() + [(5000, "a b\n\nc d\ne\n\t\nf", None, None, None), (5001, "x\na b\nc d\n e\ne\na b\nc d\ne\nf\ny", None, None, None),
                     (5002, "z\n" * 9 + "end", None, None, None)]
    for least in (1, 2, 3, 5):
        got = delete_repeated_lines(documents(spark, data), Staging(spark, "lines"), least)
        assert got.columns[:-1] == documents(spark).columns
        assert {r.doc_id: r.text for r in got.collect()} == expected(data, least)


def test_long_passages_on_few_lines(spark):
    one, half, other = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 50), ("b", 30), ("c", 20)))
    texts = [f"{one}\nshort", f"{half}\n{other}", one, f"new\n{half}\n\n{other}\nend", f"{half}\nnew", f"x\n{one}\nshort\ny", "short"]
    got = delete_repeated_lines(documents(spark, [(i, t, None, None, None) for i, t in enumerate(texts)]), Staging(spark, "lines"))
    assert [r.text for r in got.orderBy("doc_id").collect()] == [*texts[:2], "", "new\n\nend", f"{half}\nnew", "x\ny", "short"]


def test_any_extra_columns(spark):
    text = "a b\n\nc d\ne f"
    docs = spark.createDataFrame([(1, text, 7, 8, 9, 10), (2, f"x\n{text}", 7, 8, None, 10)],
                                 "_id bigint, text string, doc_id bigint, removed_lines int, gone int, `doc.text` int").withColumn("doc_id", F.col("_id"))
    got = delete_repeated_lines(docs, Staging(spark, "lines"))
    assert got.columns == ["_id", "text", "doc_id", "gone", "doc.text", "removed_lines"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, text, 1, 9, 10, 0), (2, "x\n", 2, None, 10, 3)]


def test_very_many_lines(spark):
    lines = [f"line {i}" for i in range(300_000)]
    data = [(1, "\n".join(lines), None, None, None), (2, "\n".join([*lines[::-1], *lines]), None, None, None)]
    got = delete_repeated_lines(documents(spark, data), Staging(spark, "lines")).orderBy("doc_id").collect()
    assert [r.removed_lines for r in got] == [0, 300_000]
    assert got[1].text == "\n".join(lines[::-1])


def test_no_documents(spark):
    assert delete_repeated_lines(documents(spark, []), Staging(spark, "lines")).count() == 0
