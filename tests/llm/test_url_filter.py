import math
import random
from collections import Counter

import pytest

from touchline.llm import url_filter
from touchline.llm.url_filter import best_threshold, judge_urls, score_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_rules_hosts_and_paths(spark):
    urls = {
        "http://a.example.net/en/1": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://EXAMPLE.net/EN/1?x#y": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://x.org/fr/a://b": ("x.org", "/fr/a://b", "org/fr/", "allow"),
        "http://net": ("net", "", None, None),
        "http://x.com?q=/de/": ("x.com", "", None, None),
        "no scheme/fr/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, url, "old") for k, url in enumerate(urls)], "page_id long, url string, host string")
    found = {r.url: r for r in judge_urls(pages, RULES).collect()}
    for url, (host, path, rule, verdict) in urls.items():
        row = found[url]
        assert (row.host, row.path, row.rule) == (host, path, rule), url
        assert row.verdict == verdict or verdict is None and row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), RULES).count() == 0


def _urls(seed, count):
    rng = random.Random(seed)
    for k in range(count):
        words = ["casino", "xxx", "bonus", "win"] if k % 3 else ["news", "science", "history", "library"]
        yield f"https://{rng.choice(words)}{rng.randint(0, 99)}.com/{'/'.join(rng.choices(words, k=3))}", k % 3 == 0


def test_model_tells_unseen_urls_apart(spark):
    taught, unseen = dict(_urls(4, 600)), dict(_urls(5, 200))
    rows = [*taught.items(), *((url, None) for url in unseen if url not in taught)]
    scored = score_urls(spark.createDataFrame(rows, "url string, accepted boolean"))
    threshold = best_threshold(scored)
    judged = [(r.score >= threshold) == unseen[r.url] for r in scored.where("accepted is null").collect()]
    assert len(judged) > 100 and sum(judged) > 0.95 * len(judged)


@pytest.mark.parametrize("block", [url_filter.BLOCK, 500])
def test_scores_match_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(url_filter, "BLOCK", block)
    rows = [*_urls(1, 90), ("é/\x00日", True), ("a", None), ("zz" * 300, None), ("", True), (None, False)]
    scored = score_urls(spark.createDataFrame(rows + rows[:9], "url string, accepted boolean")).collect()
    assert {r.url for r in scored} == {url for url, _ in rows if url}
    seen = {0: Counter(), 1: Counter()}

    def contexts(url):
        data = bytes(4) + url.encode()
        return [[data[at - k : at + 1] for k in range(5)] for at in range(4, len(data))]

    for r in scored:
        assert r.teaches in (-1, r.accepted)
        for runs in contexts(r.url) if r.teaches >= 0 else ():
            for run in runs:
                seen[r.teaches].update([(run, "last"), (run[:-1], "before")])
    for r in scored:
        total = 0
        for runs in contexts(r.url):
            chances = [1 / 256, 1 / 256]
            for run in runs:
                chances = [(seen[c][run, "last"] + 2 * chances[c]) / (seen[c][run[:-1], "before"] + 2) for c in (0, 1)]
            total += math.log(chances[1] / chances[0])
        assert r.score == pytest.approx(total / len(r.url.encode()), abs=1e-9)
