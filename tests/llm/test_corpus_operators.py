"""Corpus operators against brute-force versions, round trips and odd rows.

All texts, pages and URLs here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from zipstead.llm import (
    contamination, html_text, mixing, near_duplicates, quality, repeated_lines, repeated_passages, sharding, url_rules,
    warc, words,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    """Invented sentences of four to twelve invented words."""
    out: list[str] = []
    while len(out) < n:
        size = min(rng.randint(4, 12), n - len(out))
        line = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 8))) for _ in range(size)]
        out += [line[0].capitalize(), *line[1:-1], line[-1] + "."] if size > 1 else [line[0] + "."]
    return " ".join(out)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    texts: list[str | None] = [prose(rng, rng.randint(60, 200)) for _ in range(40)]
    for k in range(8):  # near copies with one changed word, exact copies, shared passages
        changed = texts[k].split()
        changed[30 + k] = "changed"
        texts.append(" ".join(changed))
        texts.append(texts[10 + k])
        texts.append(f"{prose(rng, 33)} {' '.join(texts[20].split()[3:58])} {prose(rng, 41)}")
    texts += [None, "", " \n\t", "one", "one", "Zuß. " * 300, prose(rng, 9000)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [(None, None, None, None, None), (1, "a b", "en", "s", 3), (1, "a b", "en", "s", 3), (None, "a b", None, None, 3), (2, "", "en", None, 0)]
OPERATORS = {
    "quality": quality.clean_lines,
    "kept": quality.keep_clean_documents,
    "shards": sharding.shard_documents,
    "sharded": sharding.sharded_texts,
    "mix": mixing.interleave,
    "mixed": mixing.mixed_documents,
    "near": near_duplicates.near_duplicates,
    "one": near_duplicates.one_per_class,
    "lines": repeated_lines.repeated_units,
    "passages": repeated_passages.shared_passages,
    "leaks": lambda d: contamination.find_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "clean": lambda d: contamination.without_items(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    "archives": lambda d: warc.archived_pages(d.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))),
    "urls": lambda d: url_rules.judge_urls(d, url="text"),
    "pages": lambda d: html_text.extract_text(d, html="text", into="main"),
}
ONE_ROW_EACH = {"quality", "shards", "sharded", "near", "archives", "urls", "pages"}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_empty_tables_and_clashing_columns(spark, name):
    rows = spark.createDataFrame(ODD, DOCS)
    for extra in ("key", "id", "digest", "slot", "rule", "quality", "mix", "low"):
        rows = rows.withColumn(extra, F.lit("own"))
    found = OPERATORS[name](rows).collect()
    if name in ONE_ROW_EACH:
        assert len(found) == len(ODD)
    assert OPERATORS[name](rows.limit(0)).count() == 0


def test_words_and_shingles_match_a_plain_version():
    rng = random.Random(1)
    texts = [None, "", "a", "a b\x0bc\x1cd e", "é" * 3 + " ü", prose(rng, 50)]
    found = words.find_words(texts)
    got = [(t, (texts[t] or "").encode()[s:e]) for t, s, e in zip(found.text, found.start, found.end)]
    assert got == [(i, w) for i, t in enumerate(texts) for w in (t or "").encode().split()]
    assert len({(h, w) for h, (_, w) in zip(found.hash.tolist(), got)}) == len({w for _, w in got}) == len(set(found.hash.tolist()))
    owner, _ = words.shingles(found, 5)
    assert Counter(owner.tolist()) == {i: max(len((t or "").encode().split()) - 4, 1) for i, t in enumerate(texts) if (t or "").split()}


def test_shards_are_a_permutation_with_even_counts(spark, corpus):
    for n in (1, 2, 7, 100, 1000):
        assert sorted(r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 3)).collect()) == list(range(n))
    first = sorted(map(tuple, sharding.shard_documents(corpus, 7).collect()))
    again = sorted(map(tuple, sharding.shard_documents(corpus.repartition(5), 7).collect()))
    assert first == again
    slots: dict[int, list[int]] = {}
    for row in first:
        slots.setdefault(row[4], []).append(row[5])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mix_stays_within_a_block_of_each_weight(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 90), (None, 10)], "source string, bytes long")
    plan = mixing.plan_slots(sizes, {"a": 0.5, "b": 0.4}).collect()
    assert sorted(s for row in plan for s in row.slots) == list(range(plan[0].period))
    for row in plan:
        served = 0
        for slot in range(row.period):
            served += slot in row.slots
            assert abs(served - (slot + 1) * len(row.slots) / row.period) < 1


def test_mix_reads_every_document(corpus):
    rows = mixing.interleave(corpus, block_bytes=500).select("doc_id", "mix.*").collect()
    assert {r.doc_id for r in rows if r.epoch == 0} == set(range(corpus.count()))
    assert len({(r.doc_id, r.epoch) for r in rows}) == len(rows)


def test_small_sources_are_read_a_limited_number_of_times(spark):
    rows = [(0, "tiny", "x" * 10)] + [(i, "large", "y" * 100) for i in range(1, 3001)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    for readings in (1, 4):
        found = mixing.interleave(docs, block_bytes=100, readings=readings).groupBy("doc_id").count().collect()
        times = {r.doc_id: r["count"] for r in found}
        assert times == {0: readings, **dict.fromkeys(range(1, 3001), 1)}


def test_archives_return_every_payload(spark):
    long = "é<p>\r\n0\r\n\r\n" * 300_000  # three segments
    html = [long, long, "x" * 99, "x" * 99, "y" * 100, "y" * 100, None, ""]
    pages = spark.createDataFrame([(i + 1, "http://a.example/\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archived_pages(pages).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert (got[i + 1].payload_bytes, got[i + 1].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 6: 5}
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab\r\n0\r\n\r\n")


def test_url_rules_match_a_plain_version(spark):
    rng = random.Random(3)
    hosts = ["example.net", "a.example.net", "EXAMPLE.com", "x.org", "org", "net", "notnet", "a.net.", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/en', '/en/', '/de/x/', '/fr/a', '//en/'])}{rng.choice(['', '?q=/en/', '#a'])}" for _ in range(200)]
    for row in url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string")).collect():
        rest = row.url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        fits = [r for r in url_rules.RULES if ("." + host.lower()).endswith("." + r.host) and (slash + path).startswith(r.path)]
        best = max(fits, key=lambda r: len(r.host + r.path), default=None)
        assert (row.host, row.path) == (host.lower(), slash + path)
        assert (row.rule, row.verdict) == ((best.host + best.path, best.verdict) if best else (None, "allow"))


def test_edited_benchmark_items_are_found_in_place(spark):
    rng = random.Random(5)
    items = [prose(rng, 30) for _ in range(5)]
    edited = items[0].replace("a", "A").replace(" ", "\n", 3)
    edited = edited[:40] + "xy" + edited[43:90] + edited[91:]
    docs = [f"{prose(rng, 50)} {edited} {prose(rng, 50)}", prose(rng, 200), items[1], items[2][: len(items[2]) // 2]]
    frame = lambda rows, key: spark.createDataFrame(list(enumerate(rows)), f"{key} long, text string")
    found = contamination.find_items(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (2, 1)}
    hit = next(r for r in found if r.doc_id == 0)
    assert 0 < hit.edits <= 8 and abs(hit.start - docs[0].index(edited)) <= 8 and abs(hit.end - hit.start - len(edited)) <= 8
    clean = contamination.without_items(frame(docs, "doc_id"), frame(items, "item_id"))
    assert sorted(r.doc_id for r in clean.collect()) == [1, 3]


def test_near_duplicates_match_brute_force(corpus):
    rows = [(r.doc_id, (r.text or "").split()) for r in corpus.collect()]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} for i, w in rows if w}
    close = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    links = {i: {j for j in sets if j != i and close(i, j)} for i in sets}
    for row in near_duplicates.near_duplicates(corpus).collect():
        group, todo = {row.doc_id}, [row.doc_id]
        while todo:
            new = links.get(todo.pop(), set()) - group
            group |= new
            todo += new
        assert (row.class_doc_id, row.links) == (min(group), len(links.get(row.doc_id, ())))


def test_texts_near_a_pivot_keep_their_other_partners(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 3)
    rng = random.Random(23)
    base = prose(rng, 400).split()
    texts = []
    for k in range(60):  # a chain: each text is linked with its neighbours, the ends are far apart
        texts.append(" ".join([f"new{j}" for j in range(k * 6)] + base[k * 6 :]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = near_duplicates.near_duplicates(docs).collect()
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    close = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    assert {r.doc_id: r.links for r in rows} == {i: sum(close(a, b) for b in sets) - 1 for i, a in enumerate(sets)}
    assert {r.class_doc_id for r in rows} == {0}


def test_pairs_are_found_among_many_texts_of_common_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 3)  # splits as deep as a far larger family needs
    rng = random.Random(17)
    blocks = [prose(rng, 30) for _ in range(25)]
    texts = []
    for k in range(3000):
        chosen = rng.sample(blocks, 10)
        texts.append(" ".join(sorted(chosen)))
        if k < 300:  # all but the last block in common: a similarity of 0.82
            kept = sorted(chosen)[:-1]
            texts.append(" ".join([*kept, rng.choice([b for b in blocks if b not in chosen])]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    named = {r.doc_id: r.class_doc_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert sum(named[2 * k] != named[2 * k + 1] for k in range(300)) <= 1


def test_hundreds_of_texts_around_one_passage_need_no_more_samples(spark, monkeypatch):
    rng = random.Random(17)
    passage = prose(rng, 70)
    texts = [f"{passage} {prose(rng, 25)}" for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, f"{texts[7]} more")], "doc_id long, text string")
    again = []
    more_samples = near_duplicates._more_samples
    monkeypatch.setattr(near_duplicates, "_more_samples", lambda rows: again.append(rows.count()) or more_samples(rows))
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_doc_id, r.links) for r in rows} == {k: (k, 0) for k in range(300)} | {7: (7, 1), 300: (7, 1)}
    assert not again


def test_one_row_stays_of_each_class_with_repeated_reused_and_missing_keys(spark):
    rng = random.Random(13)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    near = f"{a} more"
    rows = [(1, a), (1, a), (2, near), (2, b), (3, b), (1, c), (0, c), (None, d), (None, d), (None, f"{d} more"), (None, e), (4, e)]
    rows += [(5, ""), (5, ""), (6, ""), (None, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = Counter(map(tuple, near_duplicates.one_per_class(docs).collect()))
    without_key = [t for (i, t) in kept if i is None and t]
    assert len(without_key) == 1 and without_key[0] in (d, f"{d} more")
    assert kept == Counter([(1, a), (2, b), (0, c), (None, without_key[0]), (4, e), (5, ""), (6, ""), (None, None)])


def test_large_classes_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(9)
    base = prose(rng, 120).split()
    texts = [" ".join(base[:k] + ["new" + str(k)] + base[k + 1 :]) for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)  # several blocks
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {(r.class_doc_id, r.links) for r in rows} == {(0, 99)}


def test_shared_passages_are_found_once_kept(corpus):
    text = {r.doc_id: (r.text or "").encode() for r in corpus.collect()}
    holders = [40 + 3 * k + 2 for k in range(8)]
    passage = " ".join(text[20].decode().split()[3:58]).encode()
    spans = repeated_passages.shared_passages(corpus).collect()
    for doc in holders:
        assert any(r.doc_id == doc and passage in text[doc][r.start_byte : r.end_byte] and r.kept_doc_id == 20 for r in spans)
    assert not {r.doc_id for r in spans} & set(range(40))
    lines = repeated_lines.repeated_units(corpus).collect()
    assert set(holders) <= {r.doc_id for r in lines} and not {r.doc_id for r in lines} & set(range(40))
    for r in lines:
        assert text[r.doc_id][r.start_byte : r.end_byte].lower() in text[r.kept_doc_id].lower()


def test_every_later_line_is_reported_and_sentences_only_in_passages(spark):
    rng = random.Random(11)
    passage = f"{prose(rng, 12)} Oh yes. {prose(rng, 12)}"
    texts = [
        f"Read more here\nHome\nOne short sentence. And one more.\nOh yes. {passage} First end.",
        "read more here\nnew line of words\nHome\nOne short sentence. And one more.\nHome",
        f"One short sentence. But another end.\nBegins anew: here. {passage} Other end here.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: [] for i in range(3)}
    for r in repeated_lines.repeated_units(docs).orderBy("doc_id", "start_byte").collect():
        found[r.doc_id].append(texts[r.doc_id].encode()[r.start_byte : r.end_byte].decode())
        assert r.kept_doc_id == 0
    assert found[0] == [] and found[1] == ["read more here", "Home", "One short sentence. And one more.", "Home"]
    assert " ".join(found[2]) == passage


def test_quality_counts_match_a_plain_version():
    rng = random.Random(2)
    for text in (None, "", "a b c a b c", "x\nx\n\n \nx |", prose(rng, 80), "w " * 60, "A&B #1\x1c b\n" * 9):
        found = dict(zip([c.split()[0] for c in quality.SCHEMA.split(",")], quality.judge(text, quality.LineRules())))
        w = [x.decode() for x in (text or "").encode().split()]
        windows = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        full = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (found["n_words"], found["word_chars"], found["n_repeat_words"]) == (len(w), sum(map(len, w)), len(inside))
        assert found["n_dup_lines"] == len(full) - len(set(full)) and found["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert found["base_failed"] == (len(w) < 50 or 2 * len(inside) > len(w))


def test_long_lines_without_a_sentence_end_fail_in_any_script():
    menus = ["Home News Sport Weather Travel Contact", "Главная Новости Спорт Погода Мир Контакт", "Start Neues Sport Spaß Reisen Kontakt"]
    prose_lines = ["Он пришёл домой поздно вечером вчера…", "他 说 今天 天气 很 好。", "Er sagte: „Das macht uns allen Spaß.”", "She said that it was fine (really!)"]
    fails = lambda line: quality.fails(line.encode(), line.encode().split(), quality.LineRules())
    assert all(map(fails, menus)) and not any(map(fails, prose_lines))


def test_quality_verdicts_agree_with_labels(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    both = quality.document_quality(spark, sf01).where("not base_failed").join(labels, "doc_id")
    wrong = both.where("kept != (quality = 1)").count()
    assert wrong <= 0.02 * both.count()


def test_main_text_of_a_page_that_training_did_not_see():
    model = html_text.train()
    page = """<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice"><p>We use cookies.</p></div><article><h1>Fish &amp; chips</h1><p>One <b>bold</b>\n  word.<br>Next.
    <p>Short.</p><div class="ad">Buy now!</div><p>The end.</p></article><div class="comments"><p>First!</p></div>
    <footer>&copy; nobody</footer></body>"""
    assert html_text.main_text(page, model) == "Fish & chips\nOne bold word. Next.\nShort.\nThe end."
    assert html_text.main_text("plain  text", model) == "plain text" and html_text.main_text(None, model) == ""
    assert html_text.main_text("<div>" * 20_000 + "<p>deep", model) is not None
