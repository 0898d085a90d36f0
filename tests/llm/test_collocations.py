"""Collocations against a plain version that counts all phrases in a dictionary.

All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb

from vigil.llm import collocations

ODD = [(None, "en"), ("", "en"), (" \t. ,", None), ("Über Ü\nü a", None), ("\x0bA b\x0cA b\tA b", "en"), ("one", "xx")]


def plain(rows, longest, least, inside, top):
    count, total = Counter(), Counter()
    for text, lang in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang or "und"] += len(words)
            count.update((lang or "und", words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    kept = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    found = {}
    for (lang, w), a in kept.items():
        spans = [b for (other, v), b in kept.items() if other == lang and len(v) > len(w)
                 and any(v[i:i + len(w)] == w for i in range(len(v)))]
        if all(100 * b < inside * a for b in spans):
            cuts = ((1000000 * a * a // (count[lang, w[:k]] * count[lang, w[k:]]), k) for k in range(1, len(w)))
            score, k = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), count[lang, w[:k]], count[lang, w[k:]]))
    return sorted((lang, rank, p.decode(), -a, left, right, total[lang], -score) for lang, rows in found.items()
                  for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1))


def sample():
    rng = random.Random(1)
    words = ["The", "the", "cat", "é", "zu", "aa", "b-b", "."]
    return ODD + [("".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\r\n"]) for _ in range(rng.randrange(30))),
                   rng.choice(["en", "en", "en", None])) for _ in range(150)]


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    rows = sample()
    df = spark.createDataFrame([(t, lang, 1, "own") for t, lang in rows], "text string, lang string, n int, phrase string")
    for longest, least, inside, top, portion in ((3, 10, 50, 2000, 2_000_000), (4, 3, 40, 7, 50)):
        monkeypatch.setattr(collocations, "PORTION", portion)
        got = collocations.collocations(df, longest=longest, least=least, inside=inside, top=top).collect()
        assert sorted(map(tuple, got)) == plain(rows, longest, least, inside, top) != []


def test_shared_bits_change_nothing_and_empty_tables_have_no_phrases(spark, monkeypatch):
    rows = sample()
    df = spark.createDataFrame(rows, "text string, lang string")
    monkeypatch.setattr(collocations, "BITS", 7)
    assert sorted(map(tuple, collocations.collocations(df).collect())) == plain(rows, 3, 10, 50, 2000)
    assert collocations.collocations(df.limit(0)).count() == 0


def test_document_collocations_equal_their_sql(spark, sf_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_dir}/documents.parquet')")
    want = con.sql(collocations.DOCUMENT_COLLOCATIONS_SQL).fetchall()
    assert sorted(map(tuple, collocations.document_collocations(spark, sf_dir).collect())) == sorted(want) != []
