"""The text-preparation operators applied to named Parquet tables.

Each query is a function ``(spark, folder) -> DataFrame`` that reads ``<folder>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (bpe, decontaminate, html_text, language_id, near_duplicates, personal_data, ranked_search,
                        sharding, syncmers, token_alignment, toxicity, url_rules)
from quarry.sources.files import read_table

# (host, path prefix, verdict)
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHARDS = 24
END_OF_TEXT = "<|endoftext|>"


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict for the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document. One document in five, by a checksum of its id, is held
    out: its label is not used, so the scores of these documents show how good the model is."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_texts(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return (html_text.extract_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle into shards of equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that contain at least four fifths of a benchmark item, with the item. Items of any
    length are looked for."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (decontaminate.find_leaks(docs, read_table(spark, folder, "benchmark"), shortest=1)
            .select("doc_id", "item_id", "containment"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents").select("doc_id", "text"))


def load_vocabulary(folder: str | None = None) -> tuple[bytes, dict[str, int]]:
    """Ranks and special tokens of the byte-level BPE vocabulary in a folder, by default the one
    that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    return ranks, {END_OF_TEXT: len(ranks.splitlines())}


def token_digests(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return (bpe.encode_texts(docs, *load_vocabulary(vocabulary), decoded="decoded")
            .select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                    F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How alike a document's fingerprint is to that of the next document, and to that of the
    document with its second half replaced by the next one's beginning."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = (syncmers.with_next(docs, "doc_id", ["text"])
            .select("doc_id", "text", F.char_length("text").cast("bigint").alias("n_chars"),
                    F.col("next.text").alias("next_text"),
                    syncmers.edit_second_half("text", "next.text").alias("edited_text")))
    for text, out in (("text", "own"), ("next_text", "following"), ("edited_text", "edited")):
        rows = syncmers.syncmers(rows, text).withColumn(out, syncmers.fingerprint("anchors")).drop("anchors")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
        syncmers.as_text("own").alias("fingerprint"), syncmers.as_text("edited").alias("edited_fingerprint"),
        syncmers.likeness("own", "edited").alias("near_edited"),
        syncmers.likeness("own", "following").alias("near_next"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places and kinds of the personal data in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_identifiers(docs)).drop("text")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    exact = F.filter("spans", lambda s: s["kind"] != "identifier")
    return found.select("doc_id", *[number(k) for k in personal_data.KINDS[:4]],
                        F.sha2(listed(exact), 256).alias("base_sha256"), listed("spans").alias("spans"))


def aligned_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary correspond in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    with open(os.path.join(vocabulary or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return (token_alignment.align_tokens(docs, load_vocabulary(vocabulary)[0], pieces, groups=digest)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                    F.col("groups").alias("groups_sha256")))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    index = ranked_search.build_index(read_table(spark, folder, "documents"))
    return ranked_search.search(index, read_table(spark, folder, "benchmark"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document. One document in three, by a checksum of its id, is held out: its
    language isn't learned from, so the predictions for these documents show how good the model is."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
