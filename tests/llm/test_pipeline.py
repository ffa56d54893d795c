"""The corpus pipeline over the small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_pass_documents_on(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, number = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns, name
        left = docs.count()
        assert 0 < left <= number, name
        number = left


def test_every_kept_document_is_packed(spark, odd):
    packed = corpus_pipeline.run(spark, odd)
    assert packed.select("doc_id").distinct().count() > 500
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 1024").isEmpty()


def test_rows_are_judged_one_by_one(spark, tmp_path):
    """Rows that share an id or have none keep their own text; copies go once."""
    rng = random.Random(5)

    def text():  # made-up words
        return " ".join("".join(rng.choices("abdeiklmnorstu", k=6)) for _ in range(60))

    rows = [(i, text()) for i in range(40)] + [(7, text()), (7, text()), (None, text()), (None, text())]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in [*rows, rows[3], rows[3], (None, rows[4][1])]],
                                 "doc_id long, text string, n_chars int")
    spark.createDataFrame([(0, 1, 0), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left = sorted((r["doc_id"] or -1, r["text"]) for r in docs.collect())
        if name in ("quality classifier", "toxicity"):
            assert len(left) == 47, name
        else:
            assert left == sorted((i or -1, t) for i, t in rows), name
