"""Corpus queries against their SQL statements, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from quarry.operators import text as ops
from quarry.plans import corpus as plan

QUERIES = [
    ("word_count_whitespace", plan.WORD_COUNT_WHITESPACE_SQL),
    ("word_count_space", plan.WORD_COUNT_SPACE_SQL),
    ("word_count_nonword", plan.WORD_COUNT_NONWORD_SQL),
    ("split_headed_corpus", plan.SPLIT_HEADED_CORPUS_SQL),
    ("tokenize_terms", plan.TOKENIZE_TERMS_SQL),
    ("term_frequency", plan.TERM_FREQUENCY_SQL),
    ("document_frequency", plan.DOCUMENT_FREQUENCY_SQL),
    ("tfidf_scores", plan.TFIDF_SCORES_SQL),
    ("tfidf_top_terms", plan.TFIDF_TOP_TERMS_SQL),
    ("tfidf_scores_integer_idf", plan.TFIDF_SCORES_INTEGER_IDF_SQL),
    ("whole_file_documents", plan.WHOLE_FILE_DOCUMENTS_SQL),
    ("glob_file_scan", plan.GLOB_FILE_SCAN_SQL),
    ("normalize_tagged_tokens", plan.NORMALIZE_TAGGED_TOKENS_SQL),
    ("trigram_counts_by_line", plan.TRIGRAM_COUNTS_BY_LINE_SQL),
    ("trigram_counts_by_document", plan.TRIGRAM_COUNTS_BY_DOCUMENT_SQL),
    ("rarest_trigrams", plan.RAREST_TRIGRAMS_SQL),
    ("corpus_counters", plan.CORPUS_COUNTERS_SQL),
]


@pytest.mark.parametrize("name,sql", QUERIES, ids=[q[0] for q in QUERIES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(getattr(plan, name)(spark, folder), folder, sql)


def _lines(spark, rows, name="f"):
    return spark.createDataFrame([(name, i + 1, v) for i, v in enumerate(rows)],
                                 "file_name string, line_no int, value string")


def test_three_word_counts_differ(spark):
    lines = _lines(spark, ["a  b, 42 a"])
    ws = {r.word: r.n for r in ops.word_count_whitespace(lines).collect()}
    sp = {r.word: r.n for r in ops.word_count_space(lines).collect()}
    nw = {r.word: r.n for r in ops.word_count_nonword(lines).collect()}
    assert ws == {"a": 2, "b,": 1, "42": 1}
    assert sp == {"a": 2, "b,": 1, "42": 1, "": 1}
    assert nw == {"a": 2, "b": 1}


def test_terms_keep_case_and_split_accents(spark):
    docs = spark.createDataFrame([("1", "The the café x1 x_y")], "doc_id string, value string")
    words = [r.word for r in ops.tokenize_terms(docs, ["the"]).collect()]
    assert words == ["The", "caf"]


def test_tfidf_unsmoothed_and_integer_variant(spark):
    tf = spark.createDataFrame([("t", "1", 1, 2), ("t", "2", 1, 2)],
                               "word string, doc_id string, tf long, df long")
    got = [r.tfidf for r in ops.tfidf(tf, 3).collect()]
    assert all(abs(g - 0.4054651) < 1e-6 for g in got)
    assert [r.tfidf for r in ops.tfidf(tf, 3, integer_idf=True).collect()] == [0.0, 0.0]


def test_preamble_dropped_and_documents_whole(spark):
    lines = _lines(spark, ["intro", "== 7 ==", "x y", "", "=== 8 ===  ", "=== 9 ==="])
    got = {r.doc_id: r.text for r in ops.split_headed_corpus(lines).collect()}
    assert got == {"7": "x y\n", "8": "", "9": ""}


def test_tagged_normalisation(spark):
    lines = _lines(spark, ["Dog/nn ()/x .../x 1/2/cd /x The/at"])
    got = [r.token for r in ops.normalize_tagged_tokens(lines).orderBy("position").collect()]
    assert got == ["dog", "...", "1"]


def test_trigrams_by_line_and_by_document(spark):
    lines = _lines(spark, ["p q r", "u v"])
    assert ops.trigram_counts_by_line(lines).count() == 1
    assert ops.trigram_counts_by_document(lines).count() == 3


def test_document_trigrams_cross_short_and_empty_lines(spark):
    rows = ["p q", "", "r", "the", "s t u v", "w"]
    lines = _lines(spark, rows, "f1").unionByName(_lines(spark, ["x y", "z"], "f2"))
    got = sorted(tuple(r[:3]) for r in ops.trigram_counts_by_document(lines, chunk_size=2).collect())
    seq = "p q r s t u v w".split()
    want = sorted([tuple(seq[i:i + 3]) for i in range(len(seq) - 2)] + [("x", "y", "z")])
    assert got == want


def test_chunked_carry_forward_matches_plain_window(spark):
    from pyspark.sql import Window
    from quarry.operators.ordered import carry_forward, prefix_sum
    rows = [("f", i, (f"h{i}" if i % 7 == 3 else None)) for i in range(1, 60)]
    rows += [("g", i, (f"k{i}" if i in (5, 40) else None)) for i in range(1, 50)]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    got = carry_forward(df, ["k"], "o", F.col("v"), "c", chunk_size=4)
    w = Window.partitionBy("k").orderBy("o")
    want = df.withColumn("c", F.last("v", ignorenulls=True).over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    ps = prefix_sum(df.withColumn("x", F.col("o") % 3), ["k"], "o", F.col("x"), "s", chunk_size=5)
    want2 = df.withColumn("x", F.col("o") % 3).withColumn(
        "s", F.sum("x").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    assert sorted((r.k, r.o, r.s or 0) for r in ps.collect()) == sorted(
        (r.k, r.o, r.s or 0) for r in want2.collect())


def test_glob_regex():
    assert plan.glob_to_regex("tagged/*.pos") == r"^tagged/[^/]*\.pos$"
