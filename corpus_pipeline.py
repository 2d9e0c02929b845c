"""Prepares a corpus for training a language model: toxic documents, near-duplicates and documents
with benchmark items go, personal data is masked, and what remains is turned into tokens.

Each stage takes (spark, docs, folder), where docs are the documents that the stage before kept, and
returns documents with the same columns; the last returns tokens. ``run`` writes each stage's
result as Parquet and reads it again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontaminate, near_duplicates, personal_data, toxicity
from quarry.llm.queries import load_vocabulary
from quarry.llm.sizes import broadcast_if_small
from quarry.session import scratch_path
from quarry.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model scores 0.5 or more."""
    model = toxicity.fit(docs, read_table(spark, folder, "labels"))
    return toxicity.score_texts(docs, model).where("score < 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of texts linked by a similarity of 0.8 or more. A row only
    goes if its own text has a copy or near copy that stays, also where ids repeat or are missing."""
    again = broadcast_if_small(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
                               .select("doc_id", F.lit(True).alias("_again")))
    # Rows whose doc_id doesn't tell them apart go by a hash of id and text, above all usual ids.
    hashed = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(2**62))
    rows = docs.join(again, "doc_id", "left").withColumn("_row", F.when(
        F.col("doc_id").isNull() | F.col("_again").isNotNull(), hashed).otherwise(F.col("doc_id").cast("bigint")))
    groups = near_duplicates.near_duplicates(rows.select("_row", "text"), "_row", percent=80).checkpoint()
    groups = groups.withColumnRenamed("doc_id", "_row")
    dropped = broadcast_if_small(groups.where("not kept").select("_row").distinct())
    repeated = broadcast_if_small(groups.where("n_shingles > 0").groupBy("_row").count()
                                  .where("count > 1").select("_row"))
    left = rows.join(dropped, "_row", "left_anti")
    once = left.join(repeated, "_row", "left_anti")
    return once.unionByName(left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])).select(
        *docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain at least four fifths of a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark"))
    leaks = broadcast_if_small(leaks.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.xxhash64("text").eqNullSafe(F.col("_hash"))
    return docs.join(leaks, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind; n_chars follows the new text."""
    found = personal_data.find_personal_data(docs, personal_data.learn_identifiers(docs), out="_spans")
    masked = found.withColumn("text", personal_data.mask(F.col("text"), F.col("_spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(
        *docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The tokens of every document; ``restored`` says that they decode to its text."""
    rows = docs.select("doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text"))
    return (bpe.encode_texts(rows.withColumn("original", F.sha2("text", 256)), *load_vocabulary(), decoded="decoded")
            .select("doc_id", "lang", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                    (F.sha2("decoded", 256) == F.col("original")).alias("restored")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
