"""URL verdicts against a plain version that counts every combination of tokens.

All URLs are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from vigil.llm import urls

ODD = [None, "", "no scheme.org/x", "http://", "HTTP://ExÄMple.ORG", "x://a.org/", "http://example.org/en/12?q=/es/",
       "http://example.org#/es/", "http://notexample.org/es/1", "http://myorg/", "a://b://c.org/d", "http://a.org//x//y/9\n"]


def parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


def listed(host, path):
    fits = [r for r in urls.LISTED if ("." + host).endswith("." + r.split("/", 1)[0])
            and path.startswith("/" + r.split("/", 1)[1])]
    return min(fits, key=lambda r: (-len(r), r), default=None)


def sample():
    rng = random.Random(1)
    return ODD + [f"http://{rng.choice('abc')}.example.{rng.choice(['org', 'com', 'net'])}/"
                  f"{rng.choice(['en', 'de', 'es', 'fr'])}/{rng.randrange(300)}{rng.choice(['', '.html', '/'])}"
                  for _ in range(600)]


def test_hosts_paths_and_listed_rules(spark):
    given = sample()
    df = spark.createDataFrame([(i, u, "own") for i, u in enumerate(given)], "page_id long, url string, rule string")
    for row in urls.filter_urls(df).collect():
        host, path = parts(given[row.page_id])
        assert (row.host, row.path, row.rule) == (host, path, listed(host, path))
        assert row.rule is None or row.verdict == urls.LISTED[row.rule]


def test_mined_rules_judge_as_counting_all_combinations(spark):
    given = sample()
    df = spark.createDataFrame([(u,) for u in given], "url string")
    host, path = urls.url_parts(F.col("url"))
    rows = urls.filter_urls(df).withColumn("tokens", urls.url_tokens(host, path)).collect()
    judged = [r for r in rows if r.rule]
    seen, with_verdict = Counter(), Counter()
    for r in judged:
        for n in range(1, len(r.tokens) + 1):
            for c in combinations(sorted(r.tokens), n):
                seen[c] += 1
                with_verdict[c, r.verdict] += 1
    sure = {k: (m / seen[k[0]], m / len(judged)) for k, m in with_verdict.items()
            if m >= urls.SUPPORT * len(judged) and m >= urls.CONFIDENCE * seen[k[0]]}
    others = [r for r in rows if not r.rule]
    for r in others:
        best = max(((s[0], v) for (c, v), s in sure.items() if set(c) <= set(r.tokens)), default=None)
        surest = {v for (c, v), s in sure.items() if set(c) <= set(r.tokens) and s[0] == best[0]} if best else {urls.DEFAULT}
        assert r.verdict in surest
    assert {r.verdict for r in others} == {"allow", "block"}


def test_without_listed_urls_the_default_counts(spark):
    df = spark.createDataFrame([("http://a.net/x",), (None,)], "url string")
    assert {r.verdict for r in urls.filter_urls(df).collect()} == {urls.DEFAULT}
    assert urls.filter_urls(df.limit(0)).count() == 0
