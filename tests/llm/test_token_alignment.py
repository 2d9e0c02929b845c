"""Aligned tokens of two tokenizers against a plain loop over their public libraries."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import queries, token_alignment

RESULTS = ("groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
WORDS = ["the", "Straße", "token", "naïve", "42", "it's", "日本語", "\n", "  ", "é", "x=1;", "antidisestablishment"]
TEXTS = [" ".join(random.Random(i).choices(WORDS, k=5 + i)) for i in range(40)] + [
    None, "", " ", "a", "a", "<|endoftext|> and <s>", "joined ▁ mark", "x" * 3000, "語" * 700, " " * 500 + "a",
    "😀 \x00 ٣ ½", " ".join(random.Random(9).choices(WORDS, k=20_000))]


@pytest.fixture(scope="module")
def vocabularies():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return queries.load_vocabulary()[0], f.read()


def plain_groups(texts):
    """For each text a list of (ids of a, ids of b), cut where both sides end a token."""
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    usual = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the vocabulary
    byte_of = {chr(b): b for b in usual} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in usual)}
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = left.encode(" " + (text or ""), add_special_tokens=False).ids
        b = right.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in left.id_to_token(i)) for i in a]
        pieces = [right.id_to_piece(i) for i in b]
        bytes_b = [bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces)]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            yield []
            continue
        ends_a, ends_b = np.cumsum([*map(len, bytes_a)]).tolist(), np.cumsum([*map(len, bytes_b)]).tolist()
        cuts, before, groups = sorted(set(ends_a) & set(ends_b)), 0, []
        for cut in cuts:
            groups.append(([i for i, e in zip(a, ends_a) if before < e <= cut], [i for i, e in zip(b, ends_b) if before < e <= cut])
                          if len(a) < 5000 else None)
            before = cut
        if len(a) >= 5000:  # the same in one pass
            groups = [([], []) for _ in cuts]
            for side, (ids, ends) in enumerate(((a, ends_a), (b, ends_b))):
                for i, g in zip(ids, np.searchsorted(cuts, ends)):
                    groups[g][side].append(i)
        yield groups


def expected(texts):
    aligned = list(plain_groups(texts))
    links = [collections.Counter((x, y) for a, b in groups for x in a for y in b) for groups in aligned]
    held = collections.Counter(pair for found in links for pair in found)
    best = collections.defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for groups, found in zip(aligned, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        yield (written, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(found.values()),
               sum(n for p, n in found.items() if held[p] == best[p[0]]), sum(n * held[p] for p, n in found.items()))


@pytest.mark.parametrize("wide, sparse, links", [(4096, 512, 3_000_000), (3, 2, 300)])
def test_aligned_tokens_equal_a_plain_loop(spark, vocabularies, monkeypatch, wide, sparse, links):
    monkeypatch.setattr(token_alignment, "WIDE", wide)
    monkeypatch.setattr(token_alignment, "SPARSE", sparse)
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links)
    pair = token_alignment.TokenPair(*vocabularies)
    aligner = token_alignment.Aligner(pair)
    want = list(expected(TEXTS))
    columns, keys, times = aligner.align(TEXTS)
    assert [tuple(columns[c][i].as_py() for c in RESULTS[:5]) for i in range(len(TEXTS))] == [w[:5] for w in want]
    assert times.sum() == sum(w[4] for w in want) and (np.diff(keys) > 0).all()
    if sparse == 512:
        rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
        rows = rows.withColumn("n_a", F.lit("clash")).withColumn("row", F.col("doc_id"))
        got = {r.doc_id: r for r in token_alignment.align_tokens(rows, *vocabularies).collect()}
        assert len(got) == len(TEXTS) and all(r.row == r.doc_id for r in got.values())
        for i, w in enumerate(want):
            assert tuple(got[i][c] for c in RESULTS) == w, TEXTS[i]
        assert token_alignment.align_tokens(rows.limit(0), *vocabularies).count() == 0


def test_postings_keep_every_link_in_either_form(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(token_alignment, "SPARSE", 4)
    draw = np.random.default_rng(1)
    keys, times = np.unique((draw.integers(0, 40, 5000) << 4 | draw.integers(0, 9, 5000)) << 13
                            | draw.integers(0, 300, 5000), return_counts=True)
    times = times * draw.integers(1, 9, len(times))
    rows = pa.concat_tables([pa.table(p) for p in token_alignment.postings(keys, times, 4)])
    assert set(rows["dense"].to_pylist()) == {True, False}
    pairs = collections.Counter((int(k) >> 13) for k in keys)
    held = collections.Counter()
    for a, b, n in zip(*(rows[c].to_pylist() for c in ("a", "b", "held"))):
        held[a << 4 | b] += n
    assert held == pairs
    counts = pa.array([pairs[a << 4 | b] for a, b in zip(rows["a"].to_pylist(), rows["b"].to_pylist())])
    table = rows.append_column("n_docs", counts).append_column("is_best", pa.array([True] * len(counts)))
    back = token_alignment.scores(table.append_column("block", pa.array([7] * len(counts)))).to_pylist()
    want, links = collections.Counter(), collections.Counter()
    for k, n in zip(keys.tolist(), times.tolist()):
        want[k & 8191] += n * pairs[k >> 13]
        links[k & 8191] += n
    assert {r["place"]: (r["count_sum"], r["n_best"]) for r in back} == {d: (want[d], links[d]) for d in want}
