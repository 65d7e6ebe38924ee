import os

import pytest
from pyspark.sql import functions as F

from lakesmith.llm.classifier import score_documents, train
from lakesmith.llm.queries import quality_model
from lakesmith.sources.tables import read_table


@pytest.mark.parametrize("fold", [0, 1])
def test_accuracy_on_held_out_labels(spark, sf_dir, fold):
    larger = os.path.join(os.path.dirname(sf_dir), "sf0.1")
    docs, labels = read_table(spark, larger, "documents"), read_table(spark, larger, "labels")
    labels = labels.withColumn("good", F.expr("int(quality = 1 and toxic = 0)"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == fold
    scored = score_documents(docs, train(docs, labels.where(~held))).join(labels.where(held), "doc_id")
    rates = {r.good: r.kept for r in scored.groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[1] > 0.98 and rates[0] < 0.3


def test_odd_rows(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    rows = [(1, None, None, None), (1, "", "en", "a"), (None, "x " * 50_000, "", ""), (2, "ok", "en", None), (2, "ok", "en", None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("kept", F.lit("clash"))
    model = quality_model(docs, sf_dir)
    got = score_documents(odd, model).collect()
    assert len(got) == 5 and all(0 <= r.good_score <= 1 for r in got)
    assert score_documents(odd.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, 1)], "doc_id long, good int")
    for some, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):  # nothing to learn from
        assert {(r.good_score, r.kept) for r in score_documents(odd, train(some, known)).collect()} == {(0.5, True)}
