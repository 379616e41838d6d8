"""The corpus stages on rows with null and repeated ids; the texts are made up for these tests."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TEXTS = [" ".join(f"{name}{i}" for i in range(40)) for name in ("oak", "elm", "ash", "fir")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None, TEXTS[0]), (None, TEXTS[1]), (7, TEXTS[2]), (7, TEXTS[2]), (7, TEXTS[3]), (9, TEXTS[3]), (8, None)]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(3)


def _keys(docs):
    rows, key = corpus_pipeline.with_row_keys(docs)
    assert corpus_pipeline.row_key(rows) == key and key not in docs.columns
    return [r[key] for r in rows.collect()]


def test_every_row_has_a_key(docs):
    keys = _keys(docs)
    assert len(set(keys)) == len(keys) == 7 and None not in keys and {7, 8, 9} < set(keys)
    assert len(set(_keys(docs.withColumn("doc_id", F.col("doc_id") + (2**63 - 10))))) == 7


def _tables(spark, folder):
    spark.createDataFrame([(7, 1), (50, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", TEXTS[1])], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("clash", [False, True])
def test_null_and_repeated_ids(spark, docs, tmp_out, clash):
    if clash:  # The table's own columns may be named like those that the stages add.
        docs = docs.select("*", *(F.lit(1).alias(name) for name in ("row_key", "row_number", "key", "first", "kept", "predicted")))
    _tables(spark, tmp_out)
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tmp_out), name.replace(" ", "-"))
        assert set(columns) <= set(docs.columns)
        kept.append(Counter(r.text for r in docs.collect()))
    one = Counter([*TEXTS, None])
    assert kept == [one + Counter(TEXTS[2:]), one, one, one - Counter([TEXTS[1]])]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, tmp_out).collect()
    assert Counter(r.text for r in tokens) == Counter([TEXTS[0], *TEXTS[2:], ""])
    assert all(len(r.ids) == 4 * r.n_tokens for r in tokens)


def test_an_empty_table_passes_all_stages(spark, tmp_out):
    _tables(spark, tmp_out)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
