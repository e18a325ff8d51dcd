"""The corpus pipeline on small made-up tables with nulls, repeated rows and odd column names."""

import numpy as np
import pytest

import corpus_pipeline

DDL = "doc_id long, text string, n_chars long, `my col` string, row string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    draw, root = np.random.default_rng(21), tmp_path_factory.mktemp("corpus")
    word = lambda: "".join(draw.choice(list("abcdefgh"), 5))
    good = lambda: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(8))
    junk = lambda: "\n".join(" | ".join(word() for _ in range(12)) for _ in range(8))
    passage = " ".join(word() for _ in range(40))
    texts = [good() if i % 2 else junk() for i in range(40)]
    rows = list(enumerate(texts)) + [(50, texts[1]), (51, f"{good()}\n{passage}."), (52, None), (53, ""), (1, texts[1])]
    docs = [(i, t, len(t or ""), "x", None) for i, t in rows] + [(None, good(), None, None, "y")]
    spark.createDataFrame(docs, DDL).write.parquet(str(root / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(str(root / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(root / "benchmark.parquet"))
    return str(root)


def test_each_stage_keeps_what_it_should(spark, tables):
    docs, kept = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == ["doc_id", "text", "n_chars", "my col", "row"]
        kept.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
    odd = list(range(1, 40, 2))
    assert kept[0] == kept[1] == sorted([*odd, 1, 50, 51, None], key=str)
    assert len(kept[2]) == len(odd) + 2 and {51, None} < set(kept[2])
    assert kept[3] == [i for i in kept[2] if i != 51]
    assert corpus_pipeline.run(spark, tables).count() == len(kept[3])


def test_no_documents(spark, tables):
    docs = spark.createDataFrame([], DDL)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tables).count() == 0
