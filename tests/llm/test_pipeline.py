"""The chained stages on odd rows, on empty tables, and on copies and insults made up for the test."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import made_up_text

LABELS = "doc_id bigint, toxic int, quality int"


def stages(spark, docs, labels, folder):
    """What each stage returns, when its predecessor's rows are written and read again."""
    docs.write.parquet(f"{folder}/documents.parquet")
    labels.write.parquet(f"{folder}/labels.parquet")
    results, docs = {}, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = results[name] = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
    return results


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_odd_and_missing_rows_pass_all_stages(request, spark, tmp_path, name):
    docs = request.getfixturevalue(name)
    results = stages(spark, docs, spark.createDataFrame([(1, None, None), (None, 1, 1), (2, 0, 1), (2, 0, 1)], LABELS), tmp_path)
    *filters, last = results
    assert all(results[f].columns == docs.columns for f in filters)
    assert results["toxicity"].count() == docs.count()
    assert sum(r.length for r in results[last].collect()) >= results["source weights"].count()
    whole = corpus_pipeline.run(spark, str(tmp_path))
    assert whole.columns == results[last].columns and (whole.count() > 0) == (docs.count() > 0)


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    clean = {i: made_up_text(i) for i in range(400)}
    toxic = {i: f"{made_up_text(i)} you blorgface {made_up_text(i + 5000, 5)}" for i in range(400, 600)}  # an invented insult
    exact = {1000 + i: clean[i].upper() for i in range(20)}
    # One more space changes the text but none of its words.
    near = {2000 + i: clean[i].replace(" ", "  ", 1) for i in range(30, 50)}
    rows = [(i, t, "en", "a" if i % 3 else "b") for i, t in (clean | toxic | exact | near).items()]
    labels = spark.createDataFrame([(i, int(i in toxic), 1) for i, *_ in rows], LABELS)
    results = stages(spark, spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string"), labels, tmp_path)
    ids = {name: {r.doc_id for r in results[name].select("doc_id").collect()} for name in results}
    assert ids["toxicity"] == {*clean, *exact, *near}
    assert ids["exact copies"] == {*range(20, 400), *exact, *near}
    assert ids["near copies"] == {*range(20, 400), *exact}
    assert ids["source weights"] <= ids["near copies"] and ids["packing"] == ids["source weights"]


def test_python_gets_few_whole_texts_at_a_time_even_when_a_result_is_written_later(spark, tmp_path, monkeypatch):
    docs = spark.range(3 * corpus_pipeline.TEXTS_AT_ONCE, numPartitions=1).select(F.col("id").alias("doc_id"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["rows"])

    monkeypatch.setattr(corpus_pipeline, "pack_documents", lambda docs: docs.mapInArrow(sizes, "rows bigint"))
    before = spark.conf.get(corpus_pipeline.ROWS_AT_ONCE)
    try:
        for given, expected in ((10_000, [corpus_pipeline.TEXTS_AT_ONCE] * 3), (0, [corpus_pipeline.TEXTS_AT_ONCE] * 3), (300, [300] * 5)):
            spark.conf.set(corpus_pipeline.ROWS_AT_ONCE, given)
            packed = dict(corpus_pipeline.STAGES)["packing"](spark, docs, str(tmp_path))
            assert [r.rows for r in packed.collect()] == expected
    finally:
        spark.conf.set(corpus_pipeline.ROWS_AT_ONCE, before)
