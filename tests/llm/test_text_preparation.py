"""The text-preparation operators against brute force, exact round trips and held-out labels.

All texts, urls and personal data here are made up for the tests.
"""

from __future__ import annotations

import collections
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import (archive, bpe, components, decontaminate, html_text, near_duplicates, personal_data,
                        queries, sharding, syncmers, toxicity, url_rules)

WORDS = [f"w{i}" for i in range(400)]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def shingles(x: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (x or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.fixture(scope="module")
def documents():
    """Texts with copies, near copies in chains, and odd rows."""
    base = [text(s, 60 + s) for s in range(12)]
    rows = [(i, x) for i, x in enumerate(base)] + [(20 + i, x) for i, x in enumerate(base[:4])]
    chain = base[5].split()
    for i in range(6):
        chain = chain[:10 * i] + [f"new{i}"] + chain[10 * i + 1:]
        rows.append((40 + i, " ".join(chain)))
    return rows + [(60, None), (61, ""), (62, "one two"), (63, "One  two"), (64, "x" * 5000), (None, base[0]),
                   (65, text(99, 20_000)), (66, text(99, 20_000) + " more"), (0, base[0])]


def frame(spark, rows, schema="doc_id bigint, text string"):
    return spark.createDataFrame(rows, schema)


def test_near_duplicates_equal_brute_force(spark, documents):
    got = near_duplicates.near_duplicates(frame(spark, documents).withColumn("kept", F.lit("clash"))).collect()
    sets = {i: shingles(x) for i, x in documents if i is not None}
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])
    for i, a in sets.items():
        for j, b in sets.items():
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((top(i), top(j)))
                parent[y] = x
    assert len(got) == len(documents)
    for r in got:
        if r.doc_id is None:
            assert (r.component_id, r.kept) == (None, True)
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), top(r.doc_id)), r
            assert r.kept == (r.doc_id == r.component_id)
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


def test_large_families_are_compared_in_blocks(spark, documents):
    docs = frame(spark, documents).where("doc_id is not null").dropDuplicates(["doc_id"])
    sets = near_duplicates.sketch_texts(docs, "doc_id", "text", 5).where("n_shingles > 0")
    members = sets.select(F.col("doc_id").alias("rep"), "doc_id", "set_key", F.lit(1).alias("family"), "n_shingles")
    results = [sorted(map(tuple, components.connected_components(near_duplicates.confirm(
        members, docs, 85, 5, size)).collect())) for size in (600, 10**9)]
    assert results[0] == results[1] and results[0]


def test_blocks_follow_sizes_and_share_equal_ones(spark):
    rows = [(i, 1, 100 if i < 900 else 200 + i) for i in range(1000)]
    placed = near_duplicates._placed(frame(spark, rows, "rep bigint, family int, n_shingles bigint"), 50_000).collect()
    blocks = collections.defaultdict(list)
    for r in placed:
        blocks[r.block].append(r.n_shingles)
    assert len(placed) == 1000 and sorted(blocks) == list(range(len(blocks)))
    assert all(sum(n + 400 for n in sizes) < 75_000 for sizes in blocks.values())
    ordered = [blocks[b] for b in sorted(blocks)]
    assert all(max(x) <= min(y) for x, y in zip(ordered, ordered[1:]))


def test_different_texts_with_one_id_keep_their_links(spark):
    a, b = text(1, 80), text(2, 80)
    rows = [(1, a), (1, b), (1, b), (5, a + " more"), (7, b + " more"), (9, b + " more words"), (8, text(3, 80))]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got) == [
        (1, 1, True), (1, 1, True), (1, 1, True), (5, 1, False), (7, 1, False), (8, 8, True), (9, 1, False)]
    rows = [(3, a), (3, b), (2, a + " more"), (4, b + " more")]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(2, 2), (3, 2), (3, 3), (4, 3)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (7, 7), (None, 3)]
    got = dict(map(tuple, components.connected_components(frame(spark, links, "a int, b int")).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_leaks_equal_brute_force(spark, documents):
    items = [(i, " ".join(text(s, 60 + s).split()[9:40])) for i, s in enumerate(range(12))]
    items += [(50, "one two"), (51, None), (52, ""), (53, " ".join(items[3][1].split()[:28]) + " other end here")]
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(
        frame(spark, documents), frame(spark, items, "item_id bigint, text string")).collect()}
    want = {(d, i) for d, x in documents for i, q in items
            if shingles(q) and 100 * len(shingles(q) & shingles(x)) >= 80 * len(shingles(q))}
    assert got == want and len(want) > 12


def test_short_items_inside_long_documents_equal_brute_force(spark):
    opening = text(7, 30)
    docs = [(i, f"{opening} {text(i, 60)}") for i in range(6)] + [(6, "Yes"), (7, "oh yes \n indeed so"), (8, None), (9, "two yes")]
    docs += [(10, text(3, 40) + " OH yes indeed so it is")]
    items = [(0, "yes"), (1, "oh YES indeed"), (2, "yes indeed so it"), (3, "so it is fine"), (4, ""), (5, None)]
    # Many made-up items with one opening, as the questions of a test may have.
    items += [(10 + i, f"{' '.join(opening.split()[:8])} {' '.join(text(i, 60).split()[:30])}") for i in range(9)]

    def runs(x, n):
        words = (x or "").lower().split()
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    for shortest in (1, 3, 5):
        want = set()
        for i, q in items:
            n = min(5, len((q or "").split()))
            for d, x in docs:
                whole = n < shortest and len((x or "").split()) != n
                if n and not whole and 100 * len(runs(q, n) & runs(x, n)) >= 80 * len(runs(q, n)):
                    want.add((d, i))
        got = decontaminate.find_leaks(frame(spark, docs), frame(spark, items, "item_id bigint, text string"), shortest=shortest)
        assert {(r.doc_id, r.item_id) for r in got.collect()} == want and (6, 0) in want
        assert ((10, 0) in want) == (shortest == 1)


def test_url_rules_equal_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("a.example.org", "/es/x", "allow"),
             ("com", "/de/", "block"), ("example.org", "/es/", "block")]
    hosts = ["org", "example.org", "a.example.org", "b.a.EXAMPLE.org", "myexample.org", "x.com", "com", "", "org.", "a/b"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/x?q=/es/", "/de/#a", "/es", "?/es/")]
    urls += [None, "", "nothing", "a://b://c/d", "http://example.org/es/x"]
    rows = frame(spark, list(enumerate(urls)), "page_id int, url string").withColumn("host", F.lit("clash"))
    got = {r.page_id: r for r in url_rules.judge_urls(rows, frame(spark, rules, "host string, path string, verdict string"),
                                                      salts=3).collect()}
    assert len(got) == len(urls)
    for i, u in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, None, "allow"))
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, *best[1:]), u
    none = url_rules.judge_urls(rows, frame(spark, [], "host string, path string, verdict string"))
    assert none.where("verdict = 'allow' and rule is null").count() == len(urls)


def test_shards_are_even_and_repeatable(spark):
    rows = frame(spark, [(i, i % 7) for i in range(1000)] + [(None, None)] * 30 + [(5, 5)] * 3, "k int, v int")
    first = sharding.assign_shards(rows, ["k", "v"], 24, blocks=16).collect()
    again = sharding.assign_shards(rows.repartition(5), ["k", "v"], 24, blocks=16).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    slots = collections.defaultdict(list)
    for r in first:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} == {43, 44}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0), ["k", "v"], 24).count() == 0
    matrix = sharding.communication_matrix([5, 0, 9], [7, 7], 1)
    assert matrix.sum(axis=0).tolist() == [7, 7] and matrix.sum(axis=1).tolist() == [5, 0, 9]


@pytest.mark.parametrize("good, bad, taken", [(5, 7, 6), (40, 3, 20), (300, 700, 100)])
def test_draws_follow_the_hypergeometric_law(good, bad, taken):
    import math
    import numpy as np
    draw = np.random.default_rng(3)
    found = collections.Counter(sharding._hypergeometric(draw, good, bad, taken) for _ in range(20_000))
    for k in range(taken + 1):
        chance = math.comb(good, k) * math.comb(bad, taken - k) / math.comb(good + bad, taken)
        assert abs(found[k] / 20_000 - chance) < 0.015


def test_draws_from_trillions_of_rows_have_the_right_mean_and_spread():
    import numpy as np
    draw, good, bad, taken = np.random.default_rng(3), 10**12 // 24, 10**12 - 10**12 // 24, 10**9
    found = np.array([sharding._hypergeometric(draw, good, bad, taken) for _ in range(400)])
    spread = (taken / 24 * 23 / 24) ** 0.5
    assert abs(found.mean() - taken / 24) < spread / 4 and 0.85 < found.std() / spread < 1.15


def test_tokens_equal_the_whole_text(spark):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", "<|endoftext|>", "a<|endoftext|> b<|endof", "x" * 3000, " " * 2000 + "a", text(1, 3000),
             "日本語のテキスト" * 200, "it's  we'll\n\n x" * 200, "é à 9 ü ٣ 😀" * 300, "\x1c a\x1c b" * 300]
    rows = frame(spark, list(enumerate(texts)), "doc_id int, text string").withColumn("token_ids", F.lit(1))
    got = bpe.encode_texts(rows, *queries.load_vocabulary(), decoded="text").orderBy("doc_id").collect()
    for r, x in zip(got, texts, strict=True):
        assert list(r.token_ids) == whole.encode(x or "", add_special_tokens=False).ids
        assert r.text == (x or "")
    assert bpe.encode_texts(rows.limit(0), *queries.load_vocabulary()).count() == 0


def test_shared_chunks_are_encoded_once():
    encoder = bpe.ChunkEncoder(*queries.load_vocabulary(), mean_chunk=64)
    shared = text(5, 2000)
    encoder.encode("start " + shared)
    before = len(encoder._chunks)
    encoder.encode("another beginning of the text " + shared)
    assert len(encoder._chunks) - before <= 5 < before


def test_main_text_of_pages(spark):
    p = "<p>" + "Running text with many words, as articles have. " * 4 + "</p>"
    said = "Running text with many words, as articles have. " * 4
    pages = {
        f"<body><nav><a href=x>Home</a></nav><article><h1>T &amp; t</h1>{p}</article><footer>f</footer>": "T & t " + said,
        f"<body><div class=header>Site</div><div class=content>{p}{p}</div><div id=comments>{p}</div>": said * 2,
        f"<main><section>{p}</section><section>{p}</section><aside>{p}</aside></main>": said * 2,
        "<article><p>a<b>b</b>c 1 < 2\n x<script>var t='</p>'</script></article>": "abc 1 < 2 x",
        "": "", "just text": "just text", "<!-- only a remark": ""}
    rows = frame(spark, [(k,) for k in pages] + [(None,)], "html string")
    got = {r.html: r.text for r in html_text.extract_main_text(rows).collect()}
    assert got == {**{k: v.strip() for k, v in pages.items()}, None: ""}


SAID = "Running text with many words, as articles have."


@pytest.mark.parametrize("start", ["<body>", "<div>", "<p>", ""])
def test_an_open_head_ends_where_content_starts(start):
    page = f"<html><head><title>T</title><meta charset=utf-8>{start}{SAID}"
    assert html_text.main_text(page) == html_text.visible_text(page) == SAID


def test_a_form_around_the_page_loses_only_its_controls():
    controls = "<input type=hidden><label>Find</label><select><option>All</select>"
    for article in (f"<article><p>{SAID}</article>", f"<div><p>{SAID}</p></div>"):
        assert html_text.main_text(f"<body><form role=form>{controls}{article}<button>Go</button></form>") == SAID
    assert html_text.main_text(f"<body><div><p>{SAID}</p></div><form>{controls} Search here</form>") == SAID


@pytest.mark.parametrize("page", [
    "<body><div class='post comments-open'>{}</div>", "<body><article class='post comments-enabled'>{}</article>",
    "<body><div class='widget-content'>{}</div><div class=sidebar><a href=x>Link</a></div>",
    "<article>{}</article><div class=comments><article class=comment><p>" + SAID * 9 + "</article></div>",
    "<body><div class=content>{}</div><div id=comments><p>" + SAID * 40 + "</div>",
    "<body><div>{}</div><div class='ad box'>" + SAID * 40 + "</div>",
    "<article>{}<div class=share><a href=x>Send</a> <a href=y>Print</a></div></article>"])
def test_names_of_parts_drop_no_article(page):
    parts = f"<p>{SAID}</p><p class='share-price'>The price is 5.</p><p>{SAID}</p>"
    assert html_text.main_text(page.format(parts)) == f"{SAID} The price is 5. {SAID}"


def test_parts_of_an_article_named_like_surroundings_stay():
    page = f"<article><p>{SAID}</p><ul class=menu><li>Soup<li>Fish</ul><section id=discussion><p>{SAID}</section></article>"
    assert html_text.main_text(page) == f"{SAID} Soup Fish {SAID}"


@pytest.mark.parametrize("unit", ["<h2>Title</h2><p>Some text</p>", "<div><b>", "<b>some text <p>more", "x</i></b></p>", "<li>text"])
def test_time_follows_the_length_of_a_page(unit):
    import time
    html_text.main_text("<body>" + unit * 100)
    started = time.process_time()
    html_text.main_text("<body><div>" + unit * 8000 + SAID)
    assert time.process_time() - started < 5


def test_custom_elements_are_not_taken_for_raw_ones():
    page = f"<body><div><svg-icon name=x></svg-icon><p>{SAID}</p><template-card><p>{SAID}</p></template-card></div>"
    assert html_text.main_text(page) == html_text.visible_text(page) == f"{SAID} {SAID}"
    assert html_text.visible_text("a<svg>b</svg><script/x>c</script>d") == "ad"


def test_archive_derivatives_name_their_source(spark):
    block = "HTTP/1.1 200 OK\r\nServer: s\r\nserver: t\r\n\r\n<title>x</title><p>Hi &amp; ho"
    rows = [("<r:1>", "http://a/", "2020", "sha1:X", block), ("<r:2>", None, None, None, None)]
    out = archive.build_derivatives(frame(
        spark, rows, "record_id string, target_uri string, warc_date string, payload_digest string, block string")).collect()
    by = {(r.refers_to, r.record_type): r for r in out}
    text_record, about = by["<r:1>", "conversion"], by["<r:1>", "metadata"]
    assert len(out) == 4 and text_record.block == "Hi & ho" and text_record.headers == [("Server", "s"), ("server", "t")]
    assert text_record.source_payload_digest == about.source_payload_digest == "sha1:X"
    assert text_record.record_id in about.block and by["<r:2>", "conversion"].block == ""
    assert text_record.block_digest == archive.digest(b"Hi & ho")


def test_archive_derivatives_keep_source_headers_and_read_bytes(spark):
    head = ("HTTP/1.1 200 OK\r\nSet-Cookie: a=1; Path=/\r\nContent-Type: text/html; charset=ISO-8859-1\r\n"
            "X-Long: one\r\n  two\r\nset-cookie: b=2\r\nodd line\r\n\r\n").encode()
    body = "<p>Café</p>".encode("latin-1") + b"<p>long </p>" * 50_000
    schema = "record_id string, target_uri string, warc_date string, payload_digest string, block binary, headers int"
    rows = frame(spark, [("<r:1>", "http://a/", "2020", None, head + body, 1)] * 2, schema)
    out = archive.build_derivatives(rows).collect()
    assert len(out) == 4 and len({r.record_id for r in out}) == 2
    about = next(r for r in out if r.record_type == "metadata")
    assert [tuple(h) for h in about.headers] == [
        ("Set-Cookie", "a=1; Path=/"), ("Content-Type", "text/html; charset=ISO-8859-1"), ("X-Long", "one two"),
        ("set-cookie", "b=2"), ("odd line", "")]
    assert "http-Set-Cookie: a=1; Path=/\r\n" in about.block and "http-set-cookie: b=2\r\n" in about.block
    assert about.source_payload_digest == archive.digest(body)
    plain = next(r.block for r in out if r.record_type == "conversion")
    assert plain.split() == ["Café"] + ["long"] * 50_000
    assert archive.build_derivatives(rows.limit(0)).collect() == []
    assert archive.decode("é".encode(), "no such charset") == "é"


def test_toxicity_on_held_out_texts_and_neutral_mentions(spark):
    rows, labels = [], []
    for i in range(600):
        words = text(i, 40).split()
        bad = i % 3 == 0
        # The made-up insults come with the name of a group far more often than other texts do.
        words += ["blockhead", "nitwit"][i % 2:] if bad else []
        words += ["women"] if i % 3 == 0 or i % 10 == 1 else []
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, marks = frame(spark, rows), frame(spark, labels, "doc_id bigint, toxic int")
    model = toxicity.fit(docs, marks.where("doc_id % 5 <> 0"))
    scored = toxicity.score_texts(docs, model).join(marks, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in scored) >= 0.95 * len(scored)
    free = toxicity.fit(docs, marks.where("doc_id % 5 <> 0"), swap_penalty=0.0)
    assert abs(model.weights.get("women", 0)) < abs(free.weights["women"])
    odd = toxicity.score_texts(frame(spark, [(1, None), (2, "")]), model).collect()
    assert odd[0].score == odd[1].score < 0.5
    assert toxicity.fit(docs, marks.limit(0)).scorer()("x") < 0.01


@pytest.mark.parametrize("mention, swapped", [
    ("Les femmes lisent un livre.", "hommes"), ("Die Frauen lesen ein Buch.", "männer"),
    ("Las mujeres leen un libro.", "hombres"), ("The women read a book.", "men")])
def test_neutral_mentions_are_exchanged_in_each_language(mention, swapped):
    (words, other), = toxicity.counterfactuals(mention)
    assert other - words == {swapped}
    names = [w for kind in toxicity.GROUPS for w in kind]
    assert len(names) == len(set(names))


def test_fingerprints_follow_edits(spark):
    rows = [(i, text(i, 300)) for i in range(0, 90, 3)] + [(200, None), (201, "two words"), (202, text(0, 300)), (None, "a")]
    docs = frame(spark, rows).withColumn("text", F.coalesce("text", F.lit("")))
    order = sorted((r for r in rows if r[0] is not None), reverse=True)
    after = {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1])}
    got = syncmers.with_next(docs, "doc_id", ["text"], rows_in_range=4).collect()
    assert {r.doc_id: r.next.text for r in got if r.doc_id is not None} == after and len(got) == len(rows)
    prints = (syncmers.syncmers(docs, "text").withColumn("p", syncmers.fingerprint("anchors"))
              .select("doc_id", "text", "anchors", syncmers.as_text("p").alias("t")).collect())
    by = {r.doc_id: r for r in prints}
    assert by[0].t == by[202].t != by[3].t and by[200].t == "" and len(by[201].anchors) == 1
    # An anchor depends on its own words only: the same passage elsewhere has the same anchors.
    moved = syncmers.syncmers(frame(spark, [(1, "before it " + text(0, 300))]), "text").first().anchors
    assert {(a.place + 2, a.hash) for a in by[0].anchors} <= {(a.place, a.hash) for a in moved}


def test_long_texts_with_one_common_passage_are_a_little_alike(spark):
    passage = " ".join(f"common{i}" for i in range(60))
    a, b = (" ".join(f"{x}{i}" for i in range(5000)) for x in "ab")
    rows = [(a + " " + passage, passage + " " + b), (a, b), (a, a), ("one two", "one two"), ("", "")]
    pairs = frame(spark, rows, "a string, b string")
    for x in "ab":
        pairs = syncmers.syncmers(pairs, x).withColumn(f"p{x}", syncmers.fingerprint("anchors")).drop("anchors")
    got = [r[0] for r in pairs.select(syncmers.likeness("pa", "pb")).collect()]
    assert 0 < got[0] < 0.02 and got[1:] == [0, 1, 1, 1]


def test_ranges_hold_equally_many_rows_with_one_key_far_off(spark):
    rows = spark.range(4000).union(spark.range(10**15, 10**15 + 1)).withColumn("text", F.col("id").cast("string"))
    sizes = [r["count"] for r in rows.groupBy(syncmers.range_of(rows, "id", 100)).count().collect()]
    assert max(sizes) <= 200 and len(sizes) > 30
    follows = {r.id: int(r.next.text) for r in syncmers.with_next(rows, "id", ["text"], 100).collect()}
    assert follows == {0: 10**15, 10**15: 3999, **{i: i - 1 for i in range(1, 4000)}}


def _base_spans(x: str) -> list[tuple]:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    out = []
    for rank, (kind, pattern) in enumerate(patterns.items()):
        for m in re.finditer(pattern, x):
            digits = re.sub("[^0-9]", "", m[0])
            twice = [int(d) * 2 if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 if d > 9 else d for d in twice) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, m.end(), kind))
    return [(a, b, k) for a, _, b, k in sorted(out)]


def test_personal_data_equals_plain_patterns(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab.@+-_% 0123456789é\x01()", k=60)) for _ in range(800)]
    texts += [None, "", "a@b.c@d.e_x@y.zz", "1 " * 4000, "4111111111111111 4111 1111 1111 1111", "9" * 4000,
              "1.2.3.4.5.6.7.8 255.255.255.255 256.1.1.1", "😀 +1 (459) 555-9246 x"]
    secret = "0123456789abcdef0123456789abcdef"
    texts += [f'{text(i, 5)} token = "{secret}" {text(i + 1, 5)}' for i in range(40)]
    docs = frame(spark, [(x,) for x in texts], "text string")
    accepted = personal_data.learn_identifiers(docs)
    rows = personal_data.find_personal_data(docs, accepted).withColumn(
        "masked", personal_data.mask(F.col("text"), F.col("spans"))).collect()
    for r in rows:
        assert [tuple(s) for s in r.spans if s.kind != "identifier"] == _base_spans(r.text or ""), r.text
    hidden = [r for r in rows if r.text and secret in r.text]
    assert all("[identifier]" in r.masked and secret not in r.masked for r in hidden)
    assert personal_data.learn_identifiers(docs.limit(0)) == set()


def test_texts_with_many_matches(spark):
    many = " ".join(f"user{i}@example.org" for i in range(20_000))
    docs = frame(spark, [(many,), ("a@b.c " * 64,), ("a@b.c " * 65,)], "text string")
    got = {r.text: [tuple(s) for s in r.spans] for r in personal_data.find_personal_data(docs, []).collect()}
    assert all(spans == _base_spans(x) for x, spans in got.items()) and len(got[many]) == 20_000


def test_corpus_keeps_one_of_two_texts_four_fifths_alike(spark):
    import corpus_pipeline
    words = text(1, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:95] + [f"new{i}" for i in range(9)])), (3, text(2, 104))]
    a, b = shingles(rows[0][1]), shingles(rows[1][1])
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    left = corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "")
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_numbers_and_grouped_identifiers_are_masked(spark):
    # All numbers are made up for the test.
    hidden = ["ssn: 123-45-6789", "account 12345678", "Konto-Nr. 1234 5678", "passport number 123456789",
              "pay to DE89 3704 0044 0532 0130 00", "call 555-123-4567", "Tel. (030) 1234567", "account 12345678 90th"]
    plain = ["on 2024-01-15", "from 1914-1918", "id 2024-01-15", "about 10 000 000", "see 9807915762804490", "v 1.2.3.4567890"]
    docs = frame(spark, [(x + " then.",) for x in hidden + plain], "text string")
    rows = personal_data.find_personal_data(docs, personal_data.learn_identifiers(docs))
    got = [r[0] for r in rows.select(personal_data.mask(F.col("text"), F.col("spans"))).collect()]
    assert ["[identifier]" in x for x in got] == [True] * len(hidden) + [False] * len(plain), got
    assert got[0] == "ssn: [identifier] then." and got[4] == "pay to [identifier] then."


@pytest.mark.parametrize("harmless", [0, 1_000, 10**9])
def test_rare_personal_numbers_are_told_from_many_harmless_ones(harmless):
    # Votes of form, field name and context: 2 for, 0 against, 1 none.
    personal, plain = ["222", "122", "120", "200", "202"], ["000", "020", "100", "102", "111", "010"]
    counts = dict.fromkeys(personal, 3) | dict.fromkeys(plain, 3) | {"100": 3 + harmless, "000": 3 + harmless // 2}
    assert personal_data.personal_numbers(counts) == set(personal)


def test_corpus_keeps_different_texts_with_one_id_or_none(spark):
    import corpus_pipeline
    a, b, c = (text(i, 80) for i in (1, 2, 3))
    rows = [(1, a), (1, b), (2, b + " more"), (None, c), (None, c), (None, a), (4, ""), (5, None)]
    left = [r.text for r in corpus_pipeline.drop_near_duplicates(spark, frame(spark, rows), "").collect()]
    assert sorted(x[:len(b)] for x in left if x) == sorted([a, b, c]) and len(left) == 5


def test_queries_and_pipeline_on_odd_tables(spark, odd):
    import corpus_pipeline
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    for query in (queries.toxicity_scores, queries.document_shards, queries.document_groups,
                  queries.token_digests, queries.edit_fingerprints, queries.personal_data_spans):
        assert query(spark, odd).count() == docs, query.__name__
    tokens = corpus_pipeline.run(spark, odd)
    assert 0 < tokens.count() < docs and tokens.where("not restored").count() == 0
