"""Hashed bag-of-words features and a logistic-regression text classifier (``pyspark.ml``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import split_single_space

DEFAULT_FEATURES = 10_000


def _hashing(num_features: int, input_col: str = "_tokens", output_col: str = "features"):
    from pyspark.ml.feature import HashingTF
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def with_tokens(df: DataFrame, text: str = "body") -> DataFrame:
    """Adds ``_tokens``: the text split on single spaces, empty tokens and case kept."""
    return df.withColumn("_tokens", split_single_space(text))


def hashed_features(docs: DataFrame, key: str = "msg_id", text: str = "body",
                    num_features: int = DEFAULT_FEATURES) -> DataFrame:
    """Per document, the distinct hash buckets of its tokens (ascending) and each bucket's
    token count, from the same hashing the classifier uses."""
    vec = _hashing(num_features).transform(with_tokens(docs.select(key, text), text))
    sparse = F.unwrap_udt("features")
    return vec.select(key, sparse["indices"].alias("indices"), sparse["values"].alias("counts"))


def union_labeled(positive: DataFrame, negative: DataFrame, label: str = "label") -> DataFrame:
    """Both corpora tagged 1 and 0 and concatenated, duplicates kept."""
    return (positive.withColumn(label, F.lit(1.0))
            .unionByName(negative.withColumn(label, F.lit(0.0))))


def train_text_classifier(training: DataFrame, text: str = "body", label: str = "label",
                          num_features: int = DEFAULT_FEATURES, max_iter: int = 100,
                          reg: float = 0.0):
    """A pipeline model: single-space tokens, hashed counts, binary logistic regression."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                            regParam=reg)
    model = Pipeline(stages=[_hashing(num_features), lr]).fit(with_tokens(training, text))
    return model


def predict_labels(model, docs: DataFrame, key: str, text: str = "body") -> DataFrame:
    """(key, prediction 0/1) for every document."""
    return (model.transform(with_tokens(docs, text))
            .select(key, F.col("prediction").cast("int").alias("prediction")))
