"""Short-message queries over ``messages`` (msg_id, box 'spam' / 'ham' / NULL, body)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import classify as ops
from quarry.sources.files import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "messages")


def hashed_term_features(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed token counts (indices and counts) of every message."""
    return ops.hashed_features(_messages(spark, folder), "msg_id", "body")


def spam_model(spark: SparkSession, folder: str):
    """The spam filter trained on every labelled message (identical bodies kept)."""
    messages = _messages(spark, folder).select("msg_id", "box", "body")
    spam = messages.where(F.col("box") == "spam")
    ham = messages.where(F.col("box") == "ham")
    return ops.train_text_classifier(ops.union_labeled(spam, ham), "body", "label")


def spam_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Labels (1 spam, 0 ham) for the messages not yet labelled."""
    model = spam_model(spark, folder)
    unlabelled = _messages(spark, folder).where(F.col("box").isNull())
    return ops.predict_labels(model, unlabelled, "msg_id", "body")
