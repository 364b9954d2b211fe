import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, rows, sentence


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(4)
    clean = [(3000 + i, " ".join(f"v{rng.randrange(900)}" for _ in range(80)), "en", f"s{i % 3}", 5) for i in range(60)]
    copies = [(4000 + i, clean[i][1], "en", "s1", 5) for i in range(20)]
    data = rows() + clean + copies
    documents(spark, data).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], 1, 0) for r in clean], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    # Extra columns stay, whatever they are called.
    extra = ["_id", "copy", "copies", "kept", "gone"]
    docs, seen = documents(spark, data).select("*", *[F.lit(i).alias(c) for i, c in enumerate(extra)]), []
    for name, step in corpus_pipeline.STAGES:
        out = step(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        seen.append({r.doc_id for r in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == [*documents(spark).columns, *extra]
    good, lines, single, mixed, packed = seen
    assert {r[0] for r in clean} <= good and not {0, 7, 14, 21, 28} & good
    assert {r[0] for r in clean} <= single and not {r[0] for r in copies} & single
    assert mixed == packed
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
