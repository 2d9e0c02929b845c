"""The language of a text, from how often its words and letter sequences occur in each language.

Each word that the model knows counts by its log frequency in every language. A word that it doesn't know is
judged by its character sequences, with the ends of the word marked: by those of four characters if any of
them is known, else by shorter ones. All words and sequences of the labelled texts are counted; the model
keeps the most frequent ones, and words beyond these fall back to sequences like any other unseen word.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

ORDERS = (4, 3, 2, 1)
UNKNOWN = "und"
_WORD = re.compile(r"[^\W\d_]+")
FLUSH = 500_000  # distinct words or sequences that a task counts before it passes them on


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    return _WORD.findall(text.lower()) if text else []


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def sequences(word: str, order: int) -> list[str]:
    """The word's runs of ``order`` characters; its ends count as characters, but not alone."""
    marked = f" {word} " if order > 1 else word
    return [marked[i:i + order] for i in range(len(marked) - order + 1)]


@dataclass
class LanguageModel:
    """Log frequencies, one row per word or sequence and one column per language."""
    languages: list[str]
    prior: np.ndarray
    words: dict[str, int]
    word_values: np.ndarray
    grams: dict[str, int]
    gram_values: np.ndarray

    def unseen(self, word: str) -> np.ndarray | None:
        """Mean log frequencies of the longest known sequences; None if no character is known."""
        for order in ORDERS:
            known = [i for i in map(self.grams.get, sequences(word, order)) if i is not None]
            if known:
                return np.add.reduce(self.gram_values.take(known, axis=0)) / len(known)
        return None

    def scorer(self) -> Callable[[str | None], tuple[str, float]]:
        """A function from a text to its language and a score from 0 to 1."""
        judged: dict[str, np.ndarray] = {}
        nothing = np.zeros(len(self.languages), dtype=np.float32)

        def judge(word: str) -> np.ndarray:
            if word not in judged:
                if len(judged) > 200_000:  # start anew rather than grow with the corpus
                    judged.clear()
                found = self.unseen(word) if has_letter(word) else None
                judged[word] = nothing if found is None else found
            return judged[word]

        def score(text: str | None) -> tuple[str, float]:
            found = words_of(text)
            if not self.languages or not found or not has_letter(text):
                return UNKNOWN, 0.0
            at = np.array([self.words.get(w, -1) for w in found])
            total = self.prior + self.word_values[at[at >= 0]].sum(axis=0, dtype=np.float64)
            for i in np.flatnonzero(at < 0):
                total += judge(found[i])
            # Neighbouring words depend on each other, so the evidence grows with the root of their number.
            chance = np.exp((total - total.max()) / len(found) ** 0.5)
            best = int(np.argmax(total))
            return self.languages[best], float(chance[best] / chance.sum())

        return score


def _counted(rows: DataFrame, add: Callable[[str, int, defaultdict[str, int]], None]) -> DataFrame:
    """Sum, for each language, what ``add`` counts in all rows (lang, item, n)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Adding to a Counter item by item takes about twice as long.
        found: defaultdict[str, defaultdict[str, int]] = defaultdict(lambda: defaultdict(int))

        def passed_on() -> Iterator[pa.RecordBatch]:
            for lang, counts in found.items():
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(counts), pa.string()),
                                                  "item": pa.array(list(counts), pa.string()),
                                                  "n": pa.array(list(counts.values()), pa.int64())})
            found.clear()

        for batch in batches:
            for lang, item, n in zip(*(batch.column(c).to_pylist() for c in ("lang", "item", "n"))):
                add(item, n, found[lang])
                if len(found[lang]) > FLUSH:
                    yield from passed_on()
        yield from passed_on()

    return (rows.mapInArrow(count, "lang string, item string, n bigint")
            .groupBy("lang", "item").agg(F.sum("n").alias("n")))


def _add_words(text: str, n: int, into: defaultdict[str, int]) -> None:
    for word, times in Counter(words_of(text)).items():
        into[word] += times


def _add_sequences(word: str, n: int, into: defaultdict[str, int]) -> None:
    for order in ORDERS:
        for x in sequences(word, order):
            into[x] += n


def _table(counts: DataFrame, languages: list[str], most: int, by_length: bool) -> tuple[dict[str, int], np.ndarray]:
    """The most frequent items, ``most`` at most, with their log frequencies among all items of a language,
    or among those of equal length."""
    length = F.char_length("item") * int(by_length)
    totals = {(r[0], r[1]): r[2] for r in counts.groupBy("lang", length).agg(F.sum("n")).collect()}
    level = F.floor(16 * F.log2("all")).alias("level")
    items = counts.groupBy("item").agg(F.sum("n").alias("all"), F.map_from_entries(
        F.collect_list(F.struct("lang", "n"))).alias("by_lang")).select("item", level, "by_lang")
    # Items of one level stay or go together, so no task has to rank them.
    room, lowest = most, None
    for row in sorted(items.groupBy("level").count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        lowest = row["level"]
    if lowest is None:
        return {}, np.empty((0, len(languages)), dtype=np.float32)
    by_language = F.transform(F.array(*map(F.lit, languages)), lambda x: F.coalesce(F.col("by_lang")[x], F.lit(0)))
    kept = items.where(F.col("level") >= lowest).select("item", by_language.alias("n")).toArrow().combine_chunks()
    names = kept["item"].to_pylist()
    values = pa.compute.list_flatten(kept["n"]).to_numpy().reshape(len(names), -1)
    whole = np.array([[totals.get((x, len(n) * by_length), 0) for x in languages] for n in names])
    return {x: i for i, x in enumerate(names)}, np.log((values + 0.5) / (whole + 1)).astype(np.float32)


def fit(docs: DataFrame, lang: str = "lang", text: str = "text", most_numbers: int = 400_000) -> LanguageModel:
    """Learn from texts with a known language.

    Counts cover every row whose language isn't NULL; repeated rows count as often as they occur, and texts
    without letters add nothing. ``most_numbers`` bounds the model, which is sent to all tasks: it keeps as many
    words, and half as many sequences, as make so many numbers with one for each language.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("item"),
                       F.lit(1).cast("bigint").alias("n")).where("lang is not null")
    shares = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(shares)
    words = _counted(rows.where("item is not null"), _add_words).checkpoint()
    grams = _counted(words, _add_sequences).checkpoint()
    most = most_numbers // (2 * max(1, len(languages)))
    prior = np.log([shares[x] / sum(shares.values()) for x in languages]) if languages else np.empty(0)
    return LanguageModel(languages, prior, *_table(words, languages, most, by_length=False),
                         *_table(grams, languages, most // 2, by_length=True))


def predict(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, one of the learned languages, and ``score``, from 0 to 1, how clear the case is.

    A text that is NULL or has no letter gets ``und`` and 0, and so does every text if the model has learned
    from no row. Columns with the names of the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scorers: list = []

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        if not scorers:
            scorers.append(shared.value.scorer())
        return pd.DataFrame([scorers[0](x) for x in texts], columns=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return (docs.select(*kept, judged(F.col(text).cast("string")).alias("_judged"))
            .select(*kept, "_judged.lang_pred", "_judged.score"))
