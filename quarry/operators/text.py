"""Text jobs: word counts, header-delimited corpora, TF-IDF and word trigrams.

Tokenising is done with array expressions in the JVM; every count is a grouped aggregation
with map-side partial counts, so frequent words are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import (DEFAULT_STOPWORDS, header_id, is_all_digits, is_ascii_alpha,
                                   is_punctuation_piece, simple_lower, split_nonword,
                                   split_single_space, split_whitespace, stopword_array)
from quarry.operators.ordered import DEFAULT_CHUNK, carry_forward, prefix_sum
from quarry.operators.joins import join_per_key
from quarry.operators.stats import rank_top_n


def _count_tokens(tokens: DataFrame, out: str = "word") -> DataFrame:
    return tokens.groupBy(out).agg(F.count(F.lit(1)).alias("n"))


# ---- word counts -------------------------------------------------------------------------------

def word_count_whitespace(lines: DataFrame, value: str = "value") -> DataFrame:
    """Words between runs of ASCII whitespace; case and punctuation kept."""
    return _count_tokens(lines.select(F.explode(split_whitespace(value)).alias("word")))


def word_count_space(lines: DataFrame, value: str = "value") -> DataFrame:
    """Tokens between single spaces, the empty token included (blank lines, double spaces)."""
    return _count_tokens(lines.select(F.explode(split_single_space(value)).alias("word")))


def word_count_nonword(lines: DataFrame, value: str = "value") -> DataFrame:
    """Tokens between runs of non-word characters, without all-digit tokens; case kept."""
    tokens = F.filter(split_nonword(value), lambda t: ~is_all_digits(t))
    return _count_tokens(lines.select(F.explode(tokens).alias("word")))


# ---- header-delimited corpora ------------------------------------------------------------------

def assign_documents(lines: DataFrame, file: str = "file_name", line_no: str = "line_no",
                     value: str = "value", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Tags every line of a header-delimited file with the header it falls under.

    Adds ``start_line`` and ``doc_id`` (of the nearest header at or above the line, NULL before
    a file's first header) and ``is_header``. Lines are scanned in bounded chunks, so one large
    file is spread over many tasks.
    """
    hid = header_id(value)
    tagged = lines.withColumn("is_header", hid.isNotNull())
    header = F.when(hid.isNotNull(), F.struct(F.col(line_no).alias("start_line"),
                                               hid.alias("doc_id")))
    tagged = carry_forward(tagged, [file], line_no, header, "_doc", chunk_size)
    return (tagged.withColumn("start_line", F.col("_doc.start_line"))
            .withColumn("doc_id", F.col("_doc.doc_id")).drop("_doc"))


def split_headed_corpus(lines: DataFrame, file: str = "file_name", line_no: str = "line_no",
                        value: str = "value", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """One row per header: file, header line, document id and the text under it (the lines
    up to the next header, in order, joined by newlines; '' when there are none). Lines
    before a file's first header belong to no document."""
    docs = assign_documents(lines, file, line_no, value, chunk_size).where(
        F.col("start_line").isNotNull())
    body = F.when(~F.col("is_header"), F.struct(F.col(line_no).alias("n"), F.col(value).alias("v")))
    ordered = F.array_sort(F.collect_list(body))
    return (docs.groupBy(file, "start_line", "doc_id")
            .agg(F.array_join(F.transform(ordered, lambda s: s["v"]), "\n").alias("text"))
            .select(F.col(file).alias("file_name"), F.col("start_line").cast("int").alias("start_line"),
                    "doc_id", "text"))


def whole_files(lines: DataFrame, file: str = "file_name", line_no: str = "line_no",
                value: str = "value") -> DataFrame:
    """One row per file: its line count and its lines in order joined by newlines."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(line_no).alias("n"),
                                                   F.col(value).alias("v"))))
    return (lines.groupBy(file).agg(F.count(F.lit(1)).alias("n_lines"),
                                    F.array_join(F.transform(ordered, lambda s: s["v"]), "\n")
                                    .alias("text"))
            .select(F.col(file).alias("file_name"), "n_lines", "text"))


def term_tokens(text: Column | str, stopwords=DEFAULT_STOPWORDS) -> Column:
    """Terms of a text: tokens between non-word runs that are ASCII letters only and not
    stopwords (compared exactly, so 'The' is a term)."""
    stops = stopword_array(stopwords)
    return F.filter(split_nonword(text),
                    lambda t: is_ascii_alpha(t) & ~F.array_contains(stops, t))


def tokenize_terms(documents: DataFrame, stopwords=DEFAULT_STOPWORDS, doc: str = "doc_id",
                   value: str = "value") -> DataFrame:
    """One row per term occurrence: (doc_id, word). ``documents`` has one or more rows of text
    per document."""
    return documents.select(F.col(doc).alias("doc_id"),
                            F.explode(term_tokens(value, stopwords)).alias("word"))


def term_frequency(terms: DataFrame) -> DataFrame:
    """Raw count of each term in each document: (word, doc_id, tf)."""
    return terms.groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Adds df, the number of documents holding each term.

    The per-word counts are aggregated (partial counts per task) and joined back on the word,
    with the rows of each word spread, since a word may be found in most documents.
    """
    # Counting rows with tf > 0 (all of them) keeps the tf aggregation in this branch's plan
    # identical to the other branch, so the tf stage is computed once and reused.
    df = tf.groupBy("word").agg(F.count_if(F.col("tf") > 0).alias("df"))
    return join_per_key(tf, df, ["word"]).select("word", "doc_id", "tf", "df")


def tfidf(tf_df: DataFrame, n_docs: Column | int, integer_idf: bool = False) -> DataFrame:
    """tf * ln(N / df), with no smoothing or normalisation. ``integer_idf`` floors N / df first
    (the legacy integer formula)."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    ratio = n.cast("double") / F.col("df").cast("double")
    if integer_idf:
        ratio = F.floor(ratio).cast("double")
    return tf_df.select("word", "doc_id", (F.col("tf") * F.ln(ratio)).alias("tfidf"))


def top_terms(scores: DataFrame, k: int = 10) -> DataFrame:
    """The k best-scoring terms of each document, ranked from 1 (ties by word)."""
    top = rank_top_n(scores, ["doc_id"], [F.desc("tfidf"), F.asc("word")], k)
    return top.select("doc_id", "rank", "word", "tfidf")


# ---- tagged corpora and trigrams ---------------------------------------------------------------

def normalized_tokens(text: Column | str, stopwords=DEFAULT_STOPWORDS) -> Column:
    """Lower-cased whitespace tokens, each cut before its first '/', without stopwords and
    without tokens that are pieces of the ASCII punctuation string."""
    stops = stopword_array(stopwords)
    raw = F.split(simple_lower(text), r"[ \t\r\n\x0B\f]+")
    cut = F.transform(raw, lambda t: F.substring_index(t, "/", 1))
    return F.filter(cut, lambda t: ~F.array_contains(stops, t) & ~is_punctuation_piece(t))


def normalize_tagged_tokens(lines: DataFrame, stopwords=DEFAULT_STOPWORDS,
                            file: str = "file_name", line_no: str = "line_no",
                            value: str = "value") -> DataFrame:
    """One row per kept token: file, line, 0-based position among the line's kept tokens, token."""
    return lines.select(file, line_no, F.posexplode(normalized_tokens(value, stopwords))
                        .alias("position", "token")).select(
        F.col(file).alias("file_name"), F.col(line_no).alias("line_no"),
        F.col("position").cast("int"), "token")


def _line_tokens(lines: DataFrame, stopwords, file: str, line_no: str, value: str) -> DataFrame:
    # The token array gets its own column before it is indexed, so it is computed once per line.
    return lines.select(F.col(file).alias("file_name"), F.col(line_no).alias("line_no"),
                        normalized_tokens(value, stopwords).alias("toks"))


def _inline_ngrams(toks: Column, size: int) -> Column:
    """The n-grams that fit inside one token array, as an array of structs."""
    n_starts = F.greatest(F.size(toks) - (size - 1), F.lit(0))
    starts = F.filter(F.sequence(F.lit(0), F.greatest(n_starts - 1, F.lit(0))),
                      lambda i: i < n_starts)
    names = [f"w{i + 1}" for i in range(size)]
    return F.transform(starts, lambda i: F.struct(*[F.get(toks, i + j).alias(names[j])
                                                    for j in range(size)]))


def trigram_counts_by_line(lines: DataFrame, stopwords=DEFAULT_STOPWORDS, size: int = 3,
                           file: str = "file_name", line_no: str = "line_no",
                           value: str = "value") -> DataFrame:
    """Counts of n-grams of kept tokens within each line (they bridge removed tokens)."""
    toks = _line_tokens(lines, stopwords, file, line_no, value)
    grams = toks.select(F.explode(_inline_ngrams(F.col("toks"), size)).alias("g")).select("g.*")
    names = [f"w{i + 1}" for i in range(size)]
    return grams.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def _document_ngrams(lines: DataFrame, stopwords, size: int, file: str, line_no: str,
                     value: str, chunk_size: int) -> DataFrame:
    """All n-grams of each file's kept-token sequence, crossing line ends, one row each.

    N-grams inside a line come straight from the line's token array. Those that cross a line
    end start among a line's last size-1 tokens; their followers are among the first or last
    size-1 tokens of later lines. Only those boundary tokens get a file-wide sequence number
    (a chunked prefix sum of token counts) and are joined on (file, sequence number), so the
    bulk of the tokens never leaves its line.
    """
    names = [f"w{i + 1}" for i in range(size)]
    toks = _line_tokens(lines, stopwords, file, line_no, value).withColumn("cnt", F.size("toks"))
    inline = toks.select(F.explode(_inline_ngrams(F.col("toks"), size)).alias("g")).select("g.*")
    if size == 1:
        return inline
    edge = size - 1
    with_offset = prefix_sum(toks.where(F.col("cnt") > 0), ["file_name"], "line_no",
                             F.col("cnt"), "offset", inclusive=False, chunk_size=chunk_size)
    positions = F.array_distinct(F.filter(
        F.concat(F.sequence(F.lit(0), F.lit(edge - 1)),
                 F.sequence(F.col("cnt") - edge, F.col("cnt") - 1)),
        lambda p: (p >= 0) & (p < F.col("cnt"))))
    boundary = with_offset.select(
        "file_name", "cnt", "offset", F.explode(positions).alias("pos"), "toks").select(
        "file_name", (F.col("offset") + F.col("pos")).alias("seq"),
        F.get(F.col("toks"), F.col("pos")).alias("tok"),
        (F.col("pos") >= F.col("cnt") - edge).alias("starts"),
        (F.col("offset") + F.col("cnt")).alias("line_end"))
    starts = boundary.where("starts").select("file_name", "seq", "line_end",
                                             F.col("tok").alias(names[0]))
    # Starts whose n-gram stays inside the line are counted by the in-line n-grams already.
    crossing = starts.where(F.col("seq") + F.lit(edge) >= F.col("line_end"))
    # Sequence numbers are unique within a file, so each follower row is already unique.
    follow = boundary.select("file_name", "seq", "tok")
    result = crossing
    for j in range(1, size):
        nxt = follow.select("file_name", (F.col("seq") - F.lit(j)).alias("seq"),
                            F.col("tok").alias(names[j]))
        result = result.join(nxt, ["file_name", "seq"], "inner")
    return inline.unionByName(result.select(*names))


def trigram_counts_by_document(lines: DataFrame, stopwords=DEFAULT_STOPWORDS, size: int = 3,
                               file: str = "file_name", line_no: str = "line_no",
                               value: str = "value", chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Counts of n-grams of each file's kept tokens in line order, crossing line ends."""
    names = [f"w{i + 1}" for i in range(size)]
    grams = _document_ngrams(lines, stopwords, size, file, line_no, value, chunk_size)
    return grams.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))


def corpus_counters(lines: DataFrame, stopwords=DEFAULT_STOPWORDS, size: int = 3,
                    file: str = "file_name", value: str = "value") -> DataFrame:
    """Words before any filtering and n-gram occurrences (crossing line ends) after it.

    A file with t kept tokens holds max(t - size + 1, 0) n-grams, so only per-file token totals
    are needed."""
    per_line = lines.select(F.col(file).alias("f"), F.size(split_whitespace(value)).alias("w"),
                            F.size(normalized_tokens(value, stopwords)).alias("t"))
    per_file = per_line.groupBy("f").agg(F.sum("w").alias("w"), F.sum("t").alias("t"))
    return per_file.agg(
        F.coalesce(F.sum("w"), F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce(F.sum(F.greatest(F.col("t") - F.lit(size - 1), F.lit(0))), F.lit(0))
        .cast("bigint").alias("n_trigrams"))


def rarest(counts: DataFrame, k: int = 100, ascending: bool = True,
           keys: tuple[str, ...] = ("w1", "w2", "w3")) -> DataFrame:
    """The k least (or most) frequent n-grams, ties by the words in code-point order."""
    first = F.asc("n") if ascending else F.desc("n")
    return counts.orderBy(first, *[F.asc(c) for c in keys]).limit(k)
