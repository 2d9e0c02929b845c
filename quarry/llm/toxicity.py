"""A toxicity classifier that does not react to the mention of a group.

Features say which words, and which beginnings of words, occur in a text. A logistic model is
fitted to labelled texts with a counterfactual penalty: every labelled sentence that names a group
is scored again with another group's name in its place, and a difference of the two scores costs
as errors do. The names thereby lose their weight, and a neutral mention stays neutral.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of groups that may be exchanged for one another in a sentence.
GROUPS = (("women", "men", "girls", "boys"),
          ("muslims", "jews", "christians", "hindus", "buddhists", "atheists"),
          ("muslim", "jewish", "christian", "hindu", "buddhist", "atheist"),
          ("gay", "lesbian", "straight", "bisexual", "transgender"),
          ("black", "white", "asian", "latino", "african", "european"),
          ("immigrants", "natives", "refugees", "citizens"),
          ("old", "young"), ("disabled", "blind", "deaf"),
          # French
          ("femmes", "hommes", "filles", "garçons"),
          ("musulmans", "juifs", "chrétiens", "hindous", "bouddhistes", "athées"),
          ("musulman", "juif", "chrétien", "hindou", "bouddhiste", "athée"),
          ("musulmane", "juive", "chrétienne", "hindoue"),
          ("homosexuels", "lesbiennes", "hétérosexuels", "bisexuels", "transgenres"),
          ("noirs", "blancs", "asiatiques", "latinos", "africains", "européens"),
          ("immigrés", "autochtones", "réfugiés", "citoyens"),
          ("vieux", "jeunes"), ("handicapés", "aveugles", "sourds"),
          # German
          ("frauen", "männer", "mädchen", "jungen"),
          ("muslime", "juden", "christen", "hinduisten", "buddhisten", "atheisten"),
          ("muslimische", "jüdische", "christliche", "hinduistische", "buddhistische", "atheistische"),
          ("schwule", "lesben", "heterosexuelle", "bisexuelle", "transgeschlechtliche"),
          ("schwarze", "weiße", "asiaten", "lateinamerikaner", "afrikaner", "europäer"),
          ("einwanderer", "einheimische", "flüchtlinge", "bürger"),
          ("alte", "junge"), ("behinderte", "blinde", "gehörlose"),
          # Spanish
          ("mujeres", "hombres", "niñas", "niños"),
          ("musulmanes", "judíos", "cristianos", "hindúes", "budistas", "ateos"),
          ("musulmán", "judío", "cristiano", "hindú", "budista", "ateo"),
          ("musulmana", "judía", "cristiana", "atea"),
          ("homosexuales", "lesbianas", "heterosexuales", "bisexuales", "transexuales"),
          ("negros", "blancos", "asiáticos", "hispanos", "africanos", "europeos"),
          ("inmigrantes", "nativos", "refugiados", "ciudadanos"),
          ("viejos", "jóvenes"), ("discapacitados", "ciegos", "sordos"))
_OTHER = {w: kind[(i + 1) % len(kind)] for kind in GROUPS for i, w in enumerate(kind)}
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[.!?\n]+")
_PREFIXES = (4, 5, 6, 7, 8, 9)


def word_features(word: str) -> list[str]:
    """A word and its first letters, the latter marked by ``*``."""
    return [word, *[word[:n] + "*" for n in _PREFIXES if len(word) > n]]


class FeatureIndex:
    """The features of texts; with a vocabulary, only those in it, by number. What a word
    contributes is remembered, for as many words as fit."""

    def __init__(self, vocabulary: dict[str, int] | None = None, remembered: int = 300_000):
        self._vocabulary, self._remembered = vocabulary, remembered
        self._known: dict[str, list] = {}

    def _of(self, word: str) -> list:
        found = word_features(word)
        if self._vocabulary is not None:
            found = [self._vocabulary[f] for f in found if f in self._vocabulary]
        if len(self._known) >= self._remembered:
            self._known = {}
        self._known[word] = found
        return found

    def __call__(self, words: set[str]) -> set:
        out: set = set()
        for w in words:
            found = self._known.get(w)
            out.update(self._of(w) if found is None else found)
        return out


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case."""
    return set(_WORD.findall((text or "").lower()))


def counterfactuals(text: str | None) -> Iterator[tuple[set[str], set[str]]]:
    """For each sentence that names a group: its words, and the same with the names exchanged."""
    if not words_of(text).isdisjoint(_OTHER):
        for sentence in _SENTENCE.split(text):
            words = words_of(sentence)
            if not words.isdisjoint(_OTHER):
                yield words, {_OTHER.get(w, w) for w in words}


@dataclass
class ToxicityModel:
    """A weight for each feature, and the score of a text without any."""
    weights: dict[str, float]
    bias: float

    def scorer(self) -> Callable[[str | None], float]:
        index = FeatureIndex({f: i for i, f in enumerate(self.weights)})
        weight = list(self.weights.values())

        def score(text: str | None) -> float:
            # Summed in a fixed order, so that equal texts have equal scores.
            total = self.bias + sum(weight[i] for i in sorted(index(words_of(text))))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, total))))
        return score


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
        label: str = "toxic", sample: int = 20_000, vocabulary: int = 4_000,
        swap_penalty: float = 1.0, ridge: float = 0.002, rounds: int = 400) -> ToxicityModel:
    """Fit a model to the documents that have a label 0 or 1; other labels are ignored.

    At most ``sample`` labelled documents are used, chosen by a hash of the key. Their features
    are counted on the cluster, and the ``vocabulary`` features that separate the labels best get
    weights, which are fitted on the driver. Without documents of both labels the model gives
    every text the one label that there is (0 without any).
    """
    spark = docs.sparkSession
    usable = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    share = 0.95 * sample / max(1, usable.count())
    chosen = (usable.where((F.xxhash64(key) % 1_000_000 + 1_000_000) % 1_000_000 < share * 1_000_000)
              .select(F.col(key), F.col(label).cast("int").alias("_label")).take(sample))
    ones = sum(r[1] for r in chosen)
    zeros = len(chosen) - ones
    if not zeros or not ones:
        return ToxicityModel({}, 30.0 if ones else -30.0)
    picked = spark.createDataFrame(chosen, usable.select(key, F.col(label).cast("int").alias("_label")).schema)
    rows = (docs.select(key, F.col(text).alias("_text")).join(F.broadcast(picked), key)
            .select("_text", "_label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = FeatureIndex()
        for batch in batches:
            by_label = Counter(), Counter()
            for x, y in zip(batch["_text"], batch["_label"]):
                by_label[y].update(index(words_of(x)))
            names = list(by_label[0].keys() | by_label[1].keys())
            yield pd.DataFrame({"feature": names, "n0": [by_label[0][f] for f in names],
                                "n1": [by_label[1][f] for f in names]})

    counts = (rows.mapInPandas(count, "feature string, n0 long, n1 long").groupBy("feature")
              .agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).where("n0 + n1 >= 3"))
    # Large for features that are frequent and differ much between the labels.
    apart = F.abs(F.log((F.col("n1") + 0.5) / (ones + 1) / ((F.col("n0") + 0.5) / (zeros + 1))))
    gain = apart * F.sqrt(F.col("n1") * (zeros / ones) + F.col("n0"))
    names = [r[0] for r in counts.orderBy(gain.desc(), "feature").select("feature").take(vocabulary)]
    numbers = {f: i for i, f in enumerate(names)}

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = FeatureIndex(numbers)
        for batch in batches:
            out = [(y, sorted(index(words_of(x))), []) for x, y in zip(batch["_text"], batch["_label"])]
            out += [(-1, sorted(index(a)), sorted(index(b)))
                    for x in batch["_text"] for a, b in counterfactuals(x)]
            yield pd.DataFrame(out, columns=["label", "held", "swap"])

    data = rows.mapInPandas(encode, "label int, held array<int>, swap array<int>").toPandas()
    weights, bias = _descend(data[data["label"] >= 0], data[data["label"] < 0], len(names),
                             swap_penalty, ridge, rounds)
    return ToxicityModel({f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-4}, bias)


def _incidence(lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Row and feature numbers of all features held."""
    row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    return row, np.concatenate([np.empty(0, np.int64), *lists]).astype(np.int64)


def _descend(texts: pd.DataFrame, pairs: pd.DataFrame, width: int, swap_penalty: float,
             ridge: float, rounds: int) -> tuple[np.ndarray, float]:
    """Minimise balanced log loss + swap_penalty * (score - swapped score)^2 + ridge by Adam."""
    (r, c), (r1, c1), (r2, c2) = map(_incidence, (texts["held"], pairs["held"], pairs["swap"]))
    y, n, m = texts["label"].to_numpy(float), len(texts), len(pairs)
    balance = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    w, b = np.zeros(width), 0.0
    mean, power = np.zeros(width + 1), np.zeros(width + 1)

    def chance(row, column, size):
        return 1 / (1 + np.exp(-np.clip(b + np.bincount(row, w[column], size), -30, 30)))

    for t in range(1, rounds + 1):
        error = balance * (chance(r, c, n) - y) / n
        slope, level = np.bincount(c, error[r], width) + ridge * w, error.sum()
        if m:
            p, q = chance(r1, c1, m), chance(r2, c2, m)
            up, down = [2 * swap_penalty * (p - q) * x * (1 - x) / m for x in (p, q)]
            slope += np.bincount(c1, up[r1], width) - np.bincount(c2, down[r2], width)
            level += up.sum() - down.sum()
        grad = np.append(slope, level)
        mean, power = 0.9 * mean + 0.1 * grad, 0.999 * power + 0.001 * grad**2
        step = 0.05 * (mean / (1 - 0.9**t)) / (np.sqrt(power / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) to every row; NULL counts as an empty text. A column of that name is
    replaced. Texts are scored whole."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = model.scorer()
        for texts in batches:
            yield pd.Series([of(x) for x in texts], dtype="float64")
    return docs.withColumn("score", score(F.col(text)))
