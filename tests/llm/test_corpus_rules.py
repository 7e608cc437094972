import hashlib
import io
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from supplyplan.llm import mixing, quality_rules, sharding, toxicity, url_rules, web_archive
from supplyplan.llm.scratch import Scratch
from tests.llm.rows import documents, odd_texts, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_counting(spark):
    docs = documents(spark)
    found = quality_rules.judge(docs).filter("doc_id is not null").dropDuplicates(["doc_id"]).collect()
    assert quality_rules.judge(docs).count() == docs.count()
    for row in found:
        counts = plain_measures(odd_texts()[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts
        assert row.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])


def test_a_failing_host_loses_its_good_documents(spark):
    good, bad = [prose(seed, 80) for seed in range(60)], ["too short"] * 39
    rows = [(at, text, "good.example") for at, text in enumerate(good[:40])] + [
        (100 + at, text, "bad.example") for at, text in enumerate([*bad, good[41]])] + [(200, good[42], None), (201, None, None)]
    kept = {r.doc_id for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.kept}
    assert kept - {200} == set(range(40))


def test_slots_are_shared_evenly_and_move_little():
    shards = [f"s{n}" for n in range(20)]
    before, after = sharding.fill_slots(shards, 4099), sharding.fill_slots(shards[:-1], 4099)
    sizes = Counter(before.tolist()).values()
    assert max(sizes) - min(sizes) <= 1
    assert ((before != after) & (before != 19)).mean() < 0.1
    with pytest.raises(ValueError):
        sharding.fill_slots([], 7)


def test_rows_with_equal_keys_share_a_shard(spark):
    docs = documents(spark)
    placed = sharding.place(docs, ["a", "b", "c"]).select("row.doc_id", "row.text", "shard").collect()
    assert len(placed) == docs.count()
    assert len({(row.doc_id, row.shard) for row in placed}) == len({row.doc_id for row in placed})


def test_written_shards_hold_whole_rows(spark, tmp_path):
    docs = documents(spark)
    sharding.write_shards(docs, ["a", "b", "c"], str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    placed = sharding.place(docs, ["a", "b", "c"]).select("row.*", "slot", "shard")
    assert Counter(map(str, stored.select(placed.columns).collect())) == Counter(map(str, placed.collect()))


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow", "a.org": "block", "b.org/x": "block"}


def plain_verdict(url):
    match = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fitting = [rule for rule in RULES for own, slash, start in [rule.partition("/")]
               if (host == own or host.endswith("." + own)) and path.startswith(slash + start)]
    best = max(fitting, key=lambda rule: (rule.partition("/")[0].count("."), len(rule)), default=None)
    return host, path, best, RULES.get(best, "allow")


def test_address_verdicts_match_trying_every_rule(spark):
    urls = [None, "", "no scheme", "http://x.net/a", "http://x.net", "https://Example.NET/en/1?q", "http://www.example.net/en", "http://net/",
            "http://example.com/de/", "http://example.com/dex", "http://notexample.com/de/x", "http://q.org/fr/1#a", "http://a.org",
            "http://x.a.org/fr/2", "http://b.org/xyz/1", "http://b.org/y", "x://y://z.net/", "http://?a", "HTTP://A.ORG?b/c"]
    pages = spark.createDataFrame([(at, url, "h") for at, url in enumerate(urls)], "page_id long, url string, host string")
    for row in url_rules.judge(pages, RULES).collect():
        assert (row.host, row.path, row.rule, row.verdict) == plain_verdict(urls[row.row.page_id])


def plain_targets(words, most=3):
    """Targets by sharing out what is left until no source is above its limit."""
    weight = {source: 1 + at % 3 for at, source in enumerate(sorted(words, key=lambda source: (source is None, source or "")))}
    full = {source for source in words if not words[source]}
    while True:
        left = sum(words.values()) - sum(most * words[source] for source in full)
        level = left / (sum(weight[source] for source in words if source not in full) or 1)
        above = {source for source in words if source not in full and weight[source] * level > most * words[source]}
        if not above:
            return {source: most * words[source] if source in full else weight[source] * level for source in words}
        full |= above


def test_the_mix_meets_its_targets(spark):
    rows = [(n, prose(n, 5 + n * 7 % 200), "a" if n % 3 else ["b", "c", None][n % 9 // 3]) for n in range(900)]
    rows += [(1000, None, "d"), (1001, "one two", "e"), (1002, "one two", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = docs.select("doc_id", *mixing.measure())
    plan = mixing.plan_mix(sizes)
    joined = sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        sizes["source"], "size", "target", "words", mixing.copies().alias("copies")).collect()
    assert len(joined) == len(rows) and max(row.copies for row in joined) <= 3
    words = Counter()
    for row in joined:
        words[row.source] += row.size * row.copies
    targets = {row.source: row.target for row in joined}
    assert targets == pytest.approx(plain_targets({row.source: row.words for row in joined}), abs=1e-3)
    assert abs(sum(targets.values()) - sum(row.size for row in joined)) < 1e-3
    assert targets["d"] == 0 and targets["e"] == 12 and abs(targets["b"] / targets["c"] - 2 / 3) < 1e-6
    off = {source: words[source] - target for source, target in targets.items()}
    assert max(map(abs, off.values())) <= 5, off
    repeated = mixing.mix(docs)
    assert repeated.columns == docs.columns
    assert Counter(repeated.select("doc_id").collect()) == Counter(mixing.mix(docs).select("doc_id").collect())
    assert repeated.count() == sum(row.copies for row in joined)


def test_rates_tilt_with_the_length_and_add_up(spark):
    counts = {("up", 10): 500, ("up", 300): 40, ("up", 20_000): 1, ("down", 10): 500, ("down", 5000): 9, (None, 7): 3}
    lengths = spark.createDataFrame([(*key, n) for key, n in counts.items()], "source string, size long, n long")
    words = Counter()
    for (source, size), n in counts.items():
        words[source] += size * n
    targets = {"up": 1.9 * words["up"], "down": 0.2 * words["down"], None: 3.0 * words[None]}
    rates = mixing.balance(lengths, spark.createDataFrame([(source, words[source], target) for source, target in targets.items()],
                                                          "source string, words long, target double"), Scratch(spark, "rates"))
    found = {row.source: row for row in rates.collect()}
    rate = lambda source, size: min(3, math.exp(found[source].multiplier * size / (size + found[source].mean)))
    for source, target in targets.items():
        assert sum(n * size * rate(source, size) for (own, size), n in counts.items() if own == source) == pytest.approx(target, abs=1)
    assert 1 < rate("up", 10) < rate("up", 300) < rate("up", 20_000) <= 3 and 1 > rate("down", 10) > rate("down", 5000) > 0


def test_long_documents_leave_no_gap_in_the_mix(spark):
    # Made-up sizes: sources with one or two documents far longer than all others, each with its own hash order.
    rows = [(f"{order}", 100, order * 1_000_003 + n) for order in range(12) for n in range(2000)]
    rows += [(f"{order}", 100_000, order * 1_000_003 + 2000 + n) for order in range(12) for n in range(1 + order % 2)]
    sizes = spark.createDataFrame(rows, "source string, size long, id long").select("source", "size", F.xxhash64("id").alias("draw"))
    plan = mixing.plan_mix(sizes)
    taken = sizes.join(plan, "source").groupBy("source").agg(
        F.sum(F.col("size") * mixing.copies()).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 12
    assert max(abs(row.taken - row.target) for row in taken) <= 100, taken


def test_mix_of_odd_rows_and_of_nothing(spark):
    assert set(mixing.mix(documents(spark)).columns) == set(documents(spark).columns)
    assert mixing.mix(documents(spark, [])).count() == 0


def test_captures_survive_the_round_trip(spark):
    html = [None, "", "x" * 999, "x" * 999, "y" * 1000, "y" * 1000, "y" * 1000, "é" * 700, "a\r\n\r\nWARC/1.1\r\n\r\nb" * 90, "y" * 1000]
    rows = [(at, f"http://h/{at}\r\nX: 1" if at % 4 else None, text, 1) for at, text in enumerate(html)]
    rows += [rows[7], (None, "http://n", "y" * 1000, 1)]
    scratch = Scratch(spark, "test-archive")
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, size long"), scratch.path("w"), "2026-01-01T00:00:00Z")
    captures = web_archive.assemble(web_archive.read_archives(spark, scratch.path("w"))).collect()
    assert len(captures) == len(rows)
    stored = {c.response.record_id: c for c in captures if c.response.kind == "response"}
    for capture in captures:
        page = capture.metadata.get("page-id")
        text = (html[int(page)] if page else "y" * 1000) or ""
        response = capture.response
        assert response.payload_digest == hashlib.sha1(text.encode()).hexdigest()
        assert response.payload_bytes == len(text.encode()) and capture.request is not None
        if text == "y" * 1000 and page != "9":
            assert response.kind == "revisit" and stored[response.refers_to].metadata["page-id"] == "9"
        else:
            assert bytes(response.payload) == text.encode()


def test_line_breaks_of_every_kind_survive_in_many_archives(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "RECORDS_PER_FILE", 7)
    draw = random.Random(3)
    html = ["".join(draw.choice(["\r", "\n", "\r\n", "\r\n\r\n", "é", "word"]) for _ in range(size))
            for size in [*range(60), 40_000, 300_000]]
    scratch = Scratch(spark, "test-breaks")
    pages = spark.createDataFrame([(at, "http://h/", text) for at, text in enumerate(html)], "page_id long, url string, html string")
    web_archive.write_archives(pages, scratch.path("w"), "2026-01-01T00:00:00Z")
    captures = web_archive.assemble(scratch.write(web_archive.read_archives(spark, scratch.path("w")), "records")).collect()
    assert {int(c.metadata["page-id"]): bytes(c.response.payload).decode() for c in captures} == dict(enumerate(html))


def test_no_pages_give_no_records(spark):
    scratch = Scratch(spark, "test-no-pages")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch.path("w"), "2026-01-01T00:00:00Z")
    assert web_archive.read_archives(spark, scratch.path("w")).count() == 0


def test_broken_archive_is_reported():
    with pytest.raises(ValueError, match="not a WARC record"):
        list(web_archive.parse_archive(io.BytesIO(b"junk\r\n")))


def test_toxic_texts_are_told_apart(monkeypatch):
    # Made-up texts: the toxic ones hold one of three made-up insults among ordinary words.
    import numpy as np
    texts = [prose(n, 60) + (f" {['zork', 'blarg', 'wuzz'][n % 3]}, " if n % 4 == 0 else " ") + prose(n + 5000, 90) for n in range(800)]
    labels = np.array([int(n % 4 == 0) for n in range(800)])
    model = toxicity.fit(texts[:600], labels[:600])
    scores = model.probabilities(iter(texts[600:]))
    assert ((scores >= 0.3) == labels[600:]).mean() > 0.97
    long = prose(1, 400_000)
    clean, toxic, empty, null = model.probabilities(iter([long, long + " zork, blarg " + long, "", None]))
    assert clean < 0.3 <= toxic and empty == null < 0.3
    assert toxicity.fit(texts[1:4], labels[1:4]).probabilities(iter(["a"]))[0] < 0.01
    cut = [*odd_texts(), *[" ".join(prose(n, n).split() + [letter * 100 for letter in "abcdefgh"] * (n % 9)) for n in range(1, 200)]]
    uncut = model.probabilities(iter(cut))
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 700)
    assert len(list(toxicity._parts(cut[-1].encode()))) > 1
    assert np.allclose(uncut, model.probabilities(iter(cut)), atol=1e-6)


def test_training_on_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (14, 0), (99, 1)], "doc_id long, toxic int")
    model = toxicity.train(documents(spark), labels)
    docs = documents(spark)
    assert docs.select(toxicity.toxicity(docs["text"], model).alias("p")).filter("p between 0 and 1").count() == docs.count()
    assert toxicity.train(docs, labels, longest=0).of_word.shape == model.of_word.shape
    empty = toxicity.train(documents(spark, []), labels)
    assert empty.probabilities(iter(["a"]))[0] < 0.01
