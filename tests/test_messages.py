"""Message features and the spam filter, checked by their laws."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import classify as ops
from quarry.plans import messages as plan


def test_hashed_counts_sum_to_token_count(spark, odd):
    feats = plan.hashed_term_features(spark, odd)
    msgs = spark.read.parquet(f"{odd}/messages.parquet")
    joined = feats.join(msgs, "msg_id").select(
        F.aggregate("counts", F.lit(0.0), lambda a, c: a + c).alias("total"),
        F.size(F.split("body", " ", -1)).alias("tokens"), "indices")
    rows = joined.collect()
    assert len(rows) == msgs.count()
    for r in rows:
        assert r.total == r.tokens
        assert r.indices == sorted(set(r.indices))
        assert all(0 <= i < 10000 for i in r.indices)


def test_equal_tokens_share_buckets_and_empty_counts(spark):
    df = spark.createDataFrame([(1, "win win"), (2, "win"), (3, "")], "msg_id long, body string")
    rows = {r.msg_id: r for r in ops.hashed_features(df).collect()}
    assert rows[1].indices == rows[2].indices and rows[1].counts == [2.0]
    assert rows[3].counts == [1.0]


def test_spam_filter_accuracy_on_labelled(spark, medium):
    model = plan.spam_model(spark, medium)
    labelled = spark.read.parquet(f"{medium}/messages.parquet").where("box is not null")
    pred = ops.predict_labels(model, labelled, "msg_id", "body").join(labelled, "msg_id")
    acc = pred.select(F.avg((F.col("prediction") == F.when(F.col("box") == "spam", 1)
                             .otherwise(0)).cast("double"))).first()[0]
    assert acc >= 0.9


def test_spam_filter_labels_every_unlabelled(spark, odd):
    out = plan.spam_classifier(spark, odd)
    n = spark.read.parquet(f"{odd}/messages.parquet").where("box is null").count()
    rows = out.collect()
    assert len(rows) == n and {r.prediction for r in rows} <= {0, 1}


def test_separable_corpus(spark):
    # Made-up messages for the test: spam always mentions a prize.
    spam = spark.createDataFrame([(f"claim prize now {i}",) for i in range(20)], "body string")
    ham = spark.createDataFrame([(f"see you at lunch {i}",) for i in range(20)], "body string")
    model = ops.train_text_classifier(ops.union_labeled(spam, ham))
    new = spark.createDataFrame([(1, "prize claim"), (2, "lunch at noon")], "msg_id long, body string")
    got = {r.msg_id: r.prediction for r in ops.predict_labels(model, new, "msg_id").collect()}
    assert got == {1: 1, 2: 0}
