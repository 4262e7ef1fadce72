"""Scoring models on made-up texts, URL rules and vector search against plain versions."""

import random
import zlib

import numpy as np

from ledgerloom.llm import quality, topk_search, toxicity, url_filter


def made_up_docs(seed: int) -> list[tuple[int, str | None, int, int]]:
    """Ordinary text, text full of signs, and text with invented insults."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ren", "tu", "sa", "po", "dir"]
    out: list[tuple[int, str | None, int, int]] = []
    for i in range(1500):
        text = ["".join(rng.choices(parts, k=rng.randrange(1, 4))) for _ in range(rng.randrange(5, 80))]
        bad, toxic = i % 7 == 0, i % 5 == 1
        if toxic:
            for _ in range(1 + len(text) // 15):
                text.insert(rng.randrange(len(text)), "zwokk" + rng.choice(parts))
        out.append((i, " ".join(w + "&&&" if bad else w for w in text), int(not bad), int(toxic)))
    return out


def test_models_on_texts_they_have_not_seen(spark):
    rows = made_up_docs(2)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows] + [(3, None, None), (99999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    scored = {r["doc_id"]: r for r in toxicity.toxicity(docs, labels).collect()}
    held = [(scored[r[0]]["predicted"], r[3]) for r in rows if scored[r[0]]["held_out"]]
    assert len(scored) == len(rows) + 2 and len(held) > 200
    assert np.mean([a == b for a, b in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored.values())

    half = labels.where("doc_id % 2 = 0")
    kept = {r["doc_id"]: r["kept"] for r in quality.resample(docs, half).collect()}
    assert np.mean([kept[r[0]] == bool(r[2]) for r in rows if r[0] % 2]) > 0.98
    assert kept[9000] and kept[9001]
    none = labels.where("false")
    assert all(r["kept"] for r in quality.resample(docs, none).collect())
    assert {r["score"] for r in toxicity.toxicity(docs, none).collect()} == {0.0}


def test_toxicity_learns_from_every_label(spark):
    """Each made-up word stands in one text that is counted, and in texts that are to be judged by it."""
    rng = random.Random(4)
    folds = [zlib.crc32(str(i).encode()) % toxicity.FOLDS for i in range(20_000)]
    words = [["".join(rng.choices("abdeiklmnoprstuz", k=9)) for _ in folds] for _ in range(2)]
    counted = [[i for i, fold in enumerate(folds) if 0 < fold < 4 and i % 2 == label] for label in (0, 1)]
    assert min(map(len, counted)) > 5_000
    rows = [(i, words[i % 2][i if 0 < fold < 4 else rng.choice(counted[i % 2])], i % 2) for i, fold in enumerate(folds)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.toxicity(data.select("doc_id", "text"), data.select("doc_id", "toxic"))
    assert np.mean([r["predicted"] == r["doc_id"] % 2 for r in scored.where("held_out").collect()]) > 0.97


def test_sample_follows_the_weights(spark):
    """Of rows with weights 1, 2 and 4, a small sample holds them in about these proportions."""
    rows = spark.range(120_000).selectExpr("id AS doc_id", "ln(pow(2.0D, id % 3)) AS log_weight")
    keyed = rows.withColumn("key", rows["log_weight"] + quality.gumbel(5)).cache()
    last = quality.nth_largest(keyed, 6000)
    counts = dict(keyed.where(keyed["key"] >= last).groupBy((keyed["doc_id"] % 3).alias("kind")).count().collect())
    assert sum(counts.values()) == 6000
    assert 1.8 < counts[1] / counts[0] < 2.2 and 3.5 < counts[2] / counts[0] < 4.4


def test_length_changes_no_weight(spark):
    texts = ["ka lo mi ren tu"] * 3
    docs = spark.createDataFrame([(i, " ".join([t] * 4 ** i)) for i, t in enumerate(texts)], "doc_id long, text string")
    ratios = np.random.default_rng(1).normal(size=1 << quality.BUCKET_BITS)
    weights = [r["log_weight"] for r in quality.weigh(docs, ratios).orderBy("doc_id").collect()]
    assert abs(weights[2] - weights[1]) < 0.2 * np.abs(weights).max() + 10


def test_nth_largest_with_ties(spark):
    values = [float(v) for v in [5, 5, 5, 1, 2, 2, 9, -3]] + [i / 7 for i in range(500)]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for n in (1, 2, 100, 505, len(values)):
        assert quality.nth_largest(keys, n) == sorted(values, reverse=True)[n - 1]


def test_url_decisions_reach_aliases(spark):
    html = '<head><LINK rel="canonical" href="https://ok.example.org/fr/a"></head>'
    refresh = '<meta http-equiv="refresh" content="0; url=http://bad.net/x">'
    pages = [(1, "http://site.example/p", html), (2, "http://other.example/q?x=1", refresh), (3, "http://www.other.example/q.html?x=1", None),
             (4, "HTTP://A.Example.NET/en/1#top", ""), (5, "http://a.example.net/de", ""), (6, None, html), (7, "nothing", ""),
             (8, "http://free.example/", ""), (8, "http://free.example/", ""), (9, "http://other.example/q?x=2", "")]
    rules = spark.createDataFrame(url_filter.STANDARD_RULES, "verdict string, host string, path string")
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in got) == [
        (1, "site.example", "/p", "", "allow"), (2, "other.example", "/q", "", "block"),
        (3, "www.other.example", "/q.html", "", "block"), (4, "a.example.net", "/en/1", "example.net/en/", "allow"),
        (5, "a.example.net", "/de", "net/", "block"), (6, "", "", "", "allow"), (7, "", "", "", "allow"),
        (8, "free.example", "/", "", "allow"), (8, "free.example", "/", "", "allow"), (9, "other.example", "/q", "", "allow")]


def test_decisions_equal_a_plain_search(spark):
    """Random redirects, whose groups are walked page by page."""
    rng = random.Random(8)
    hosts = ["a.example", "b.example", "shop.net", "example.net", "x.org", "example.com"]
    urls = [f"https://{rng.choice(hosts)}/{rng.choice(['en', 'fr', 'de'])}/{i}" for i in range(120)]
    targets = {i: rng.randrange(120) for i in rng.sample(range(120), 70)}
    pages = [(i, url, f'<meta http-equiv=refresh content="0;url={urls[targets[i]]}">' if i in targets else "") for i, url in enumerate(urls)]

    def ruled(url):
        host, path = url[8:].split("/", 1)
        fits = [(len(h + p), v) for v, h, p in url_filter.STANDARD_RULES
                if ("." + host).endswith("." + h) and ("/" + path).startswith(p)]
        return max(fits)[1] if fits else None

    want = {}
    for i, url in enumerate(urls):
        group, waiting = {i}, [i]
        while waiting:
            at = waiting.pop()
            near = {targets.get(at, at)} | {a for a, b in targets.items() if b == at}
            waiting += near - group
            group |= near
        found = {ruled(urls[j]) for j in group}
        want[i] = ruled(url) or ("allow" if "allow" in found else "block" if "block" in found else "allow")
    rules = spark.createDataFrame(url_filter.STANDARD_RULES, "verdict string, host string, path string")
    got = url_filter.filter_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == want and len({(v, r["rule"]) for v, r in zip(want.values(), got)}) > 3


def test_relative_targets_become_whole_addresses(spark):
    targets = ["//spam.net/x", "page2.html", "?id=3", "/top", "../up/./a", "https://b.example/../c", "mailto:jo", "#part", "", ".."]
    page = "http://a.example/d/e/f.html?q=1#top"
    html = "".join(f'<link rel="canonical" href="{t}">' for t in targets)
    links = url_filter.page_links(spark.createDataFrame([(1, page, html), (2, "http://c.example", '<link rel=canonical href="g">')],
                                                        "page_id long, url string, html string"))
    got = [(r["a"], r["b"]) for r in links.collect()]
    assert {b for a, b in got if a == page} == {
        "https://a.example/d/e/f?q=1", "http://spam.net/x", "http://a.example/d/e/page2.html", "http://a.example/d/e/f.html?id=3",
        "http://a.example/top", "http://a.example/d/up/a", "https://b.example/c", "http://a.example/d/e/f.html?q=1#part",
        "http://a.example/d/"}
    assert ("http://c.example", "http://c.example/g") in got


def test_search_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "SHARD_ROWS", 300)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + rng.normal(size=16) * 0.05).round(2).tolist() for i in range(1000)]
    rows = list(enumerate(vectors)) + [(2000, None), (2010, []), (2020, [float("nan")] * 16), (2030, [None] * 16),
                                           (None, vectors[0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"])
           for r in topk_search.top_k(frame, frame["vec_id"] % 10 == 0, k=5).collect()}
    whole = np.floor(np.array(vectors, np.float32).astype(float) * 64).astype(int)
    assert len(got) == 500
    for query in range(0, 1000, 10):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(1000), -scores)).tolist() if i != query][:5]
        assert [got[query, r + 1] for r in range(5)] == [(i, scores[i]) for i in order]
