"""Text corpus queries over ``corpus_lines`` (file_name, line_no, value).

Files are told apart by folder: ``prose/`` holds plain sentences, ``headed/`` documents under
``=== id ===`` header lines, and ``tagged/`` part-of-speech tagged tokens.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import DEFAULT_STOPWORDS, header_id
from quarry.operators import text as ops
from quarry.operators.recommend import similar_items
from quarry.session import scratch_path
from quarry.sources.files import read_table
from quarry.sources.sinks import sink_key_value, sink_single_file


def _lines(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    lines = read_table(spark, folder, "corpus_lines")
    return lines.where(F.col("file_name").startswith(prefix)) if prefix else lines


def word_count_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the prose files, split on whitespace runs."""
    return ops.word_count_whitespace(_lines(spark, folder, "prose/"))


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space token counts, stored as one text file and read back."""
    counts = ops.word_count_space(_lines(spark, folder, "prose/"))
    return sink_single_file(counts, scratch_path(spark, "word_count_space"))


def word_count_nonword(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of the prose files, split on non-word runs, without all-digit tokens."""
    return ops.word_count_nonword(_lines(spark, folder, "prose/"))


def split_headed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the headed files, one row per header."""
    return ops.split_headed_corpus(_lines(spark, folder, "headed/"))


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the headed corpus tagged with their document; header lines included."""
    return ops.assign_documents(_lines(spark, folder, "headed/")).where(
        F.col("doc_id").isNotNull())


def _terms(docs: DataFrame, stopwords) -> DataFrame:
    return ops.tokenize_terms(docs.where(~F.col("is_header")), stopwords)


def tokenize_terms(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Term occurrences (doc_id, word) of the headed corpus."""
    return _terms(_documents(spark, folder), stopwords)


def term_frequency(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Raw term counts per document of the headed corpus."""
    return ops.term_frequency(_terms(_documents(spark, folder), stopwords))


def document_frequency(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Term counts per document with the number of documents holding each term."""
    return ops.document_frequency(ops.term_frequency(_terms(_documents(spark, folder), stopwords)))


def _scores(spark: SparkSession, folder: str, stopwords, integer_idf: bool = False) -> DataFrame:
    docs = _documents(spark, folder)
    # N counts every document, including those without terms. Every document starts at a
    # header, so N is the number of distinct header ids: a filter on the scan, used as a scalar.
    headers = _lines(spark, folder, "headed/").select(header_id("value").alias("doc_id"))
    n_docs = headers.where(F.col("doc_id").isNotNull()).select(F.count_distinct("doc_id")).scalar()
    tf_df = ops.document_frequency(ops.term_frequency(_terms(docs, stopwords)))
    return ops.tfidf(tf_df, n_docs, integer_idf)


def tfidf_scores(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Every (word, document) score, stored as delimited text and read back."""
    return sink_key_value(_scores(spark, folder, stopwords), scratch_path(spark, "tfidf_scores"))


def tfidf_scores_integer_idf(spark: SparkSession, folder: str,
                             stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """The scores with N / df floored before the logarithm, the legacy integer formula (terms
    in over half the documents then score 0); for comparing with reports made with it."""
    return _scores(spark, folder, stopwords, integer_idf=True)


def tfidf_top_terms(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS,
                    k: int = 10) -> DataFrame:
    """The k best-scoring terms of every document of the headed corpus."""
    return ops.top_terms(_scores(spark, folder, stopwords), k)


def similar_documents(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS, k: int = 5) -> DataFrame:
    """The k documents most alike to every document of the headed corpus, by the cosine of their term scores.
    Terms that all documents hold have score 0 and pair nothing."""
    scores = _scores(spark, folder, stopwords).where("tfidf > 0")
    return (similar_items(scores, k, user="word", item="doc_id", rating="tfidf").where("similarity > 0")
            .select("doc_id", F.col("rank").cast("int").alias("rank"), "similar_id", "similarity"))


def whole_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every corpus file as one row of text, lines in order."""
    return ops.whole_files(_lines(spark, folder))


def glob_to_regex(pattern: str) -> str:
    """A file-name glob as an anchored regex: '*' is any run without '/', '?' one such
    character, everything else itself."""
    parts = []
    for ch in pattern:
        parts.append("[^/]*" if ch == "*" else "[^/]" if ch == "?" else re.escape(ch))
    return "^" + "".join(parts) + "$"


def glob_file_scan(spark: SparkSession, folder: str, pattern: str = "tagged/*.pos") -> DataFrame:
    """Rows of the files whose whole name matches the glob."""
    literal_head = re.split(r"[*?]", pattern, maxsplit=1)[0]
    lines = _lines(spark, folder, literal_head or None)
    return lines.where(F.col("file_name").rlike(glob_to_regex(pattern)))


def normalize_tagged_tokens(spark: SparkSession, folder: str,
                            stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Kept tokens of the tagged files with their line and position."""
    return ops.normalize_tagged_tokens(_lines(spark, folder, "tagged/"), stopwords)


def trigram_counts_by_line(spark: SparkSession, folder: str,
                           stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Trigram counts of the tagged files, within lines."""
    return ops.trigram_counts_by_line(_lines(spark, folder, "tagged/"), stopwords)


def trigram_counts_by_document(spark: SparkSession, folder: str,
                               stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Trigram counts of the tagged files, across line ends within a file."""
    return ops.trigram_counts_by_document(_lines(spark, folder, "tagged/"), stopwords)


def corpus_counters(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS) -> DataFrame:
    """Words before filtering and trigrams after filtering, over the tagged files."""
    return ops.corpus_counters(_lines(spark, folder, "tagged/"), stopwords)


def trigram_report(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS,
                   k: int = 100) -> tuple[DataFrame, DataFrame]:
    """The trigram job end to end: all counts and the corpus totals stored as delimited text;
    returns (the k rarest trigrams, the totals), both read back from storage."""
    lines = _lines(spark, folder, "tagged/")
    out = scratch_path(spark, "trigrams")
    counts = sink_key_value(ops.trigram_counts_by_document(lines, stopwords), f"{out}/counts")
    totals = sink_key_value(ops.corpus_counters(lines, stopwords), f"{out}/totals")
    return ops.rarest(counts, k), totals


def rarest_trigrams(spark: SparkSession, folder: str, stopwords=DEFAULT_STOPWORDS,
                    k: int = 100) -> DataFrame:
    """The k rarest trigrams, from counts stored as delimited text."""
    return trigram_report(spark, folder, stopwords, k)[0]


# Stopwords as a SQL list, for the statements below.
_STOPS = ", ".join(f"'{w}'" for w in DEFAULT_STOPWORDS)

WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\r\n\x0B\f]+')) AS word
  FROM corpus_lines WHERE starts_with(file_name, 'prose/')) t
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_SPACE_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(string_split(value, ' ')) AS word
  FROM corpus_lines WHERE starts_with(file_name, 'prose/')) t
GROUP BY word
"""

WORD_COUNT_NONWORD_SQL = r"""
SELECT word, count(*) AS n FROM (
  SELECT unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS word
  FROM corpus_lines WHERE starts_with(file_name, 'prose/')) t
WHERE word <> '' AND NOT regexp_full_match(word, '[0-9]+') GROUP BY word
"""

_HEADED_SQL = r"""
  headed AS (
    SELECT file_name, line_no, value,
           CASE WHEN regexp_full_match(value, '=+ [0-9]+ =+[ \t\r\n\x0B\f]*')
                THEN regexp_extract(value, '^=+ ([0-9]+) =+', 1) END AS hid
    FROM corpus_lines WHERE starts_with(file_name, 'headed/')),
  tagged_lines AS (
    SELECT h.*, max(CASE WHEN hid IS NOT NULL THEN line_no END)
             OVER (PARTITION BY file_name ORDER BY line_no) AS start_line
    FROM headed h),
  docs AS (
    SELECT t.file_name, t.line_no, t.value, t.hid IS NOT NULL AS is_header, t.start_line,
           s.hid AS doc_id
    FROM tagged_lines t JOIN headed s ON s.file_name = t.file_name AND s.line_no = t.start_line)
"""

SPLIT_HEADED_CORPUS_SQL = f"""
WITH {_HEADED_SQL}
SELECT file_name, CAST(start_line AS INTEGER) AS start_line, doc_id,
       coalesce(string_agg(CASE WHEN NOT is_header THEN value END, chr(10) ORDER BY line_no), '')
         AS text
FROM docs GROUP BY file_name, start_line, doc_id
"""

_TERMS_SQL = f"""
  terms AS (
    SELECT doc_id, word FROM (
      SELECT doc_id, unnest(regexp_split_to_array(value, '[^A-Za-z0-9_]+')) AS word
      FROM docs WHERE NOT is_header) u
    WHERE regexp_full_match(word, '[A-Za-z]+') AND word NOT IN ({_STOPS}))
"""

TOKENIZE_TERMS_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL}
SELECT doc_id, word FROM terms
"""

TERM_FREQUENCY_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL}
SELECT word, doc_id, count(*) AS tf FROM terms GROUP BY word, doc_id
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL},
  tf AS (SELECT word, doc_id, count(*) AS tf FROM terms GROUP BY word, doc_id)
SELECT word, doc_id, tf, count(*) OVER (PARTITION BY word) AS df FROM tf
"""

_SCORES_SQL = f"""
  tf AS (SELECT word, doc_id, count(*) AS tf FROM terms GROUP BY word, doc_id),
  tfdf AS (SELECT word, doc_id, tf, count(*) OVER (PARTITION BY word) AS df FROM tf),
  scores AS (
    SELECT word, doc_id, tf * ln((SELECT count(DISTINCT doc_id) FROM docs) / CAST(df AS DOUBLE))
           AS tfidf FROM tfdf)
"""

TFIDF_SCORES_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL}, {_SCORES_SQL}
SELECT word, doc_id, tfidf FROM scores
"""

TFIDF_SCORES_INTEGER_IDF_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL},
  tf AS (SELECT word, doc_id, count(*) AS tf FROM terms GROUP BY word, doc_id),
  tfdf AS (SELECT word, doc_id, tf, count(*) OVER (PARTITION BY word) AS df FROM tf)
SELECT word, doc_id,
       tf * ln(floor((SELECT count(DISTINCT doc_id) FROM docs) / CAST(df AS DOUBLE))) AS tfidf
FROM tfdf
"""

TFIDF_TOP_TERMS_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL}, {_SCORES_SQL}
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, tfidf FROM (
  SELECT doc_id, word, tfidf,
         row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, word) AS rank
  FROM scores) r
WHERE rank <= 10
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH {_HEADED_SQL}, {_TERMS_SQL}, {_SCORES_SQL},
  norms AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS norm FROM scores GROUP BY doc_id),
  dots AS (SELECT a.doc_id, b.doc_id AS similar_id, sum(a.tfidf * b.tfidf) AS dot
           FROM scores a JOIN scores b ON a.word = b.word AND a.doc_id <> b.doc_id GROUP BY 1, 2),
  alike AS (SELECT d.doc_id, similar_id, round(dot / (n.norm * s.norm), 6) AS similarity
            FROM dots d JOIN norms n ON n.doc_id = d.doc_id JOIN norms s ON s.doc_id = similar_id WHERE dot > 0)
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank, similar_id, similarity
FROM alike WHERE similarity > 0 QUALIFY rank <= 5
"""

WHOLE_FILE_DOCUMENTS_SQL = """
SELECT file_name, count(*) AS n_lines, string_agg(value, chr(10) ORDER BY line_no) AS text
FROM corpus_lines GROUP BY file_name
"""

GLOB_FILE_SCAN_SQL = """
SELECT file_name, line_no, value FROM corpus_lines
WHERE regexp_full_match(file_name, 'tagged/[^/]*\\.pos')
"""

_TAGGED_SQL = rf"""
  raw AS (
    SELECT file_name, line_no,
           list_transform(regexp_split_to_array(lower(value), '[ \t\r\n\x0B\f]+'),
                          lambda t: split_part(t, '/', 1)) AS toks,
           len(list_filter(regexp_split_to_array(value, '[ \t\r\n\x0B\f]+'), lambda t: t <> ''))
             AS n_words
    FROM corpus_lines WHERE starts_with(file_name, 'tagged/')),
  kept AS (
    SELECT file_name, line_no, n_words,
           list_filter(toks, lambda t: t NOT IN ({_STOPS})
                       AND NOT contains('!"#$%&''()*+,-./:;<=>?@[\]^_`{{|}}~', t)) AS toks
    FROM raw),
  tokens AS (
    SELECT file_name, line_no, CAST(i AS INTEGER) AS position, toks[i + 1] AS token
    FROM (SELECT file_name, line_no, toks, unnest(range(len(toks))) AS i FROM kept) u),
  seq AS (
    SELECT file_name, token,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no, position) AS s
    FROM tokens)
"""

NORMALIZE_TAGGED_TOKENS_SQL = f"""
WITH {_TAGGED_SQL}
SELECT file_name, line_no, position, token FROM tokens
"""

TRIGRAM_COUNTS_BY_LINE_SQL = f"""
WITH {_TAGGED_SQL}
SELECT a.token AS w1, b.token AS w2, c.token AS w3, count(*) AS n
FROM tokens a
JOIN tokens b ON b.file_name = a.file_name AND b.line_no = a.line_no AND b.position = a.position + 1
JOIN tokens c ON c.file_name = a.file_name AND c.line_no = a.line_no AND c.position = a.position + 2
GROUP BY 1, 2, 3
"""

_DOC_TRIGRAMS_SQL = """
  trigrams AS (
    SELECT a.token AS w1, b.token AS w2, c.token AS w3, count(*) AS n
    FROM seq a
    JOIN seq b ON b.file_name = a.file_name AND b.s = a.s + 1
    JOIN seq c ON c.file_name = a.file_name AND c.s = a.s + 2
    GROUP BY 1, 2, 3)
"""

TRIGRAM_COUNTS_BY_DOCUMENT_SQL = f"""
WITH {_TAGGED_SQL}, {_DOC_TRIGRAMS_SQL}
SELECT w1, w2, w3, n FROM trigrams
"""

RAREST_TRIGRAMS_SQL = f"""
WITH {_TAGGED_SQL}, {_DOC_TRIGRAMS_SQL}
SELECT w1, w2, w3, n FROM trigrams ORDER BY n, w1, w2, w3 LIMIT 100
"""

CORPUS_COUNTERS_SQL = f"""
WITH {_TAGGED_SQL}
SELECT CAST((SELECT coalesce(sum(n_words), 0) FROM kept) AS BIGINT) AS n_words,
       CAST((SELECT coalesce(sum(greatest(t - 2, 0)), 0)
             FROM (SELECT file_name, sum(len(toks)) AS t FROM kept GROUP BY file_name))
            AS BIGINT) AS n_trigrams
"""
