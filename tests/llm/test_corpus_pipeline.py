import glob

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_stages_in_turn(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-2]:
        docs = spark.createDataFrame(stage(spark, docs, sf_small).collect(), docs.schema)
        assert docs.columns == columns
        assert 0 < docs.count() <= left
        left = docs.count()
    assert docs.select("doc_id").distinct().count() == left
    rows = corpus_pipeline.run(spark, sf_small).orderBy("start").collect()
    assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.collect()}
    assert [r.doc_id for r in rows] == sorted(r.doc_id for r in rows)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(rows, rows[1:], strict=False))


def test_odd_documents_and_no_documents(spark, sf_small, scratch):
    """The whole chain over awkward rows, and over a table without any."""
    for name, texts in (("odd", [*ODD_TEXTS, *(prose(i, 50) for i in range(60, 70))]), ("none", [])):
        docs = documents(spark, texts)
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.read.parquet(f"{sf_small}/benchmark.parquet").write.parquet(f"{scratch}/{name}/benchmark.parquet")
        rows = corpus_pipeline.run(spark, f"{scratch}/{name}", f"{scratch}/{name}/tokens").collect()
        assert bool(rows) == bool(texts)
        assert bool(glob.glob(f"{scratch}/{name}/tokens/part=*/number=0/tokens=*/*.txt")) == bool(texts)
