"""Language identification on held-out texts. The four languages are made up for the test."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import language_id

SYLLABLES = {"aa": "ka ro mi tu", "bb": "sch ein ung ker", "cc": "ção lho nha es", "дд": "ни ко ва ла"}


def sentence(lang: str, seed: int, words: int) -> str:
    draw = random.Random(f"{lang} {seed}")
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=draw.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, lang, sentence(lang, i, 30)) for i in range(60) for lang in SYLLABLES]
    rows += [(900, None, "no language"), (901, "aa", None), (902, "aa", ""), (903, "bb", "123 ½")] + [rows[0]] * 3
    return spark.createDataFrame(rows, "doc_id int, lang string, text string")


@pytest.mark.parametrize("most_numbers", [400_000, 1600])
def test_languages_of_unseen_texts(spark, labelled, most_numbers):
    model = language_id.fit(labelled, most_numbers=most_numbers)
    assert model.languages == sorted(SYLLABLES) and len(model.words) * 2 * len(SYLLABLES) <= most_numbers
    new = [(i, lang, sentence(lang, 1000 + i, n)) for i in range(30) for lang in SYLLABLES for n in (1, 3, 40)]
    rows = spark.createDataFrame(new, "i int, lang string, text string").withColumn("score", F.lit("clash"))
    got = language_id.predict(rows, model).collect()
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got)
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got)


def test_texts_without_letters_have_no_language(spark, labelled):
    texts = [None, "", " ", "12 34", "½ ² ٣ _", "!?", "\U0001f600"]
    model = language_id.fit(labelled)
    rows = spark.createDataFrame([(x,) for x in texts], "text string")
    assert {tuple(r)[1:] for r in language_id.predict(rows, model).collect()} == {("und", 0.0)}
    nothing = language_id.fit(labelled.limit(0))
    assert language_id.predict(labelled, nothing).select("lang_pred").distinct().collect() == [("und",)]
    assert language_id.predict(labelled.limit(0), model).count() == 0


def test_unseen_words_fall_back_to_shorter_sequences(labelled):
    model = language_id.fit(labelled)
    assert model.unseen("§") is None
    longest = [x for x in language_id.sequences("karox", 4) if x in model.grams]
    assert longest
    assert model.unseen("karox").tolist() == model.gram_values[[model.grams[x] for x in longest]].mean(axis=0).tolist()
    assert language_id.sequences("ab", 4) == [" ab "] and language_id.sequences("ab", 1) == ["a", "b"]


def test_counts_cover_all_rows(spark, labelled):
    want = collections.Counter((r.lang, w) for r in labelled.collect() if r.lang for w in language_id.words_of(r.text))
    rows = labelled.where("lang is not null").select("lang", F.coalesce("text", F.lit("")).alias("item"), F.lit(1).alias("n"))
    got = language_id._counted(rows, language_id._add_words).collect()
    assert {(r.lang, r["item"]): r.n for r in got} == want


def test_sequences_count_as_often_as_their_words(spark):
    rows = [("aa", "otto", 3), ("aa", "to", 2), ("aa", "to", 2), ("bb", "otto", 1), ("bb", "", 5)]
    want = collections.Counter()
    for lang, word, n in rows:
        for order in language_id.ORDERS:
            want.update({(lang, x): n * k for x, k in collections.Counter(language_id.sequences(word, order)).items()})
    frame = spark.createDataFrame(rows, "lang string, item string, n bigint")
    got = language_id._counted(frame, language_id._add_sequences).collect()
    assert {(r.lang, r["item"]): r.n for r in got} == want and want["aa", "to "] == 7
    assert language_id._counted(frame.limit(0), language_id._add_sequences).count() == 0
