import random

import numpy as np
import pytest

from slowlens.llm import url_filter
from slowlens.llm.url_filter import BlockedBloom, fit_filter, judge_urls

PAGES, RULES = "page_id long, url string, host string, rule string", "host string, path string, verdict string"


def parts_of(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min(i for i in (*(rest.find(c) for c in "/?#"), len(rest)) if i >= 0)
    host, rest = rest[:end], rest[end:]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), rest.split("?")[0].split("#")[0]


def judged(url, rules):
    """Every rule compared with the URL, one after the other."""
    host, path = parts_of(url)
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, "allow"))


def invented(seed):
    """Made-up addresses and rules over a few labels, with odd and very long ones."""
    rng = random.Random(seed)
    host = lambda: ".".join(rng.choices(["a", "b", "com", "Net", "é"], k=rng.randint(1, 4)))
    path = lambda: "/" + "/".join(rng.choices(["en", "e", "fr", "", "x y"], k=rng.randint(0, 3)))
    rules = [(host().lower(), path(), rng.choice(["allow", "block"])) for _ in range(60)]
    urls = [f"http://{host()}{rng.choice([path(), ''])}{rng.choice(['', '?q=/en', '#a://b', '?a#b'])}" for _ in range(400)]
    odd = [None, "", "://", "a.com/en", "http://", "http://a.com.", "http://.com/", "http://a.com:80/en", "x\ny://COM/en\n/",
           "http://" + "a." * 50_000 + "com/en/", "http://com/" + "e" * 500_000, "http://a://b"]
    return [*urls, *odd, *urls[:30]], rules


@pytest.mark.parametrize("max_blocks, broadcast", [(1 << 18, 100_000), (1, 0)])
def test_equals_comparing_every_rule(spark, monkeypatch, max_blocks, broadcast):
    monkeypatch.setattr(url_filter, "BROADCAST_RULES", broadcast)
    urls, rules = invented(max_blocks)
    pages = spark.createDataFrame([(i % 400, url, "clash", "clash") for i, url in enumerate(urls)], PAGES)
    got = judge_urls(pages, spark.createDataFrame([*rules, (None, "/", "block")], RULES), max_blocks=max_blocks)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    expected = [(i % 400, *judged(url, rules)) for i, url in enumerate(urls)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))


def test_filter_holds_all_keys_and_few_others(spark):
    keys = spark.range(20_000).selectExpr("concat('host', id, '/') AS key")
    bloom = fit_filter(keys, 20_000 // url_filter.BLOCK_KEYS + 1)
    assert bloom.may_hold([f"host{i}/" for i in range(20_000)]).all()
    assert bloom.may_hold([f"other{i}/" for i in range(50_000)]).mean() < 0.001


def test_empty_tables(spark):
    none = spark.createDataFrame([], RULES)
    assert judge_urls(spark.createDataFrame([], PAGES), none).collect() == []
    one = judge_urls(spark.createDataFrame([(1, "http://a.com/", None, None)], PAGES), none).collect()
    assert [tuple(r) for r in one] == [(1, "a.com", "/", None, "allow")]
    assert not BlockedBloom(np.zeros((1, 8), np.uint64)).may_hold(["a"]).any()
