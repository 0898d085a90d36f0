"""Rearranged texts against a plain version that splits and joins strings.

All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from vigil.llm import middles

ODD = [None, "", " ", "a", "ab", "Straße ÉÉ 12", "é日本🙂", "<P", "a<S>b", "P><", "\n\n", "word " * 40, "same", "same"]


def plain(key, text):
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_rearranged_texts_equal_the_plain_version_and_are_restored(spark):
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choice("abC é日\n<>PSM.1🙂") for _ in range(rng.randrange(40))) for _ in range(400)]
    df = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(texts)], "doc_id long, text string, form string, n int")
    rows = middles.restore(middles.fill_in_middle(df).select("doc_id", "fim.*")).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        assert tuple(row[1:6]) == plain(row.doc_id, text or "")
        assert row.restored == (text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert middles.fill_in_middle(df.limit(0)).count() == 0


def test_cuts_are_found_in_later_blocks(monkeypatch):
    monkeypatch.setattr(middles, "BLOCK", 7)
    text = "ab 日本 cd, " * 30
    for draws in ((3, 200, 0, 50), (999, 17, 0, 5)):
        n, form, prefix, middle, out = middles.rearranged(text, draws)
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        a, b = sorted(d % (n + 1) for d in draws[:2])
        assert (n, prefix, middle) == (len(units), len("".join(units[:a])), len("".join(units[a:b])))
        assert middles.restored(out, form) == text


def test_markers_that_overlap_are_refused():
    for markers in (("", "<S>", "<M>"), ("<<", "<S>", "<M>"), ("<P>", "P", "<M>"), ("ab", "bc", "d"), ("aba", "x", "y")):
        with pytest.raises(ValueError):
            middles.check_markers(markers)
    middles.check_markers(middles.MARKERS)
