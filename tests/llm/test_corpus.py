"""The language-model jobs against brute force, round trips and held-out rows.

All texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from vigil.llm import (crf, embeddings, fingerprints, jaccard, licenses, packing, pages, quality, tables, tokenize,
                       toxicity, trees, warc)

ODD = [None, "", " ", "a", "Straße ÉÉ ΑΣ", "x\x1cy\x85z", "<|endoftext|>b it's I'LL 12½", "é 日本語 🙂", "z" * 3000]


def prose(rng, n):
    return " ".join("".join(rng.choice(["ba", "lo", "ti", "ren", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", -i, 0.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, id long, score double")


def test_tokens_equal_the_library_and_decode(spark):
    from tokenizers import Tokenizer
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokenize.DEFAULT_VOCABULARY))
    rng, vocabulary = random.Random(1), tokenize.read_vocabulary()
    texts = ODD + [prose(rng, 60) for _ in range(30)]
    rows = tokenize.decode(tokenize.encode(table(spark, texts), vocabulary), vocabulary).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        ids = known.encode(text or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == known.decode(ids, skip_special_tokens=False)


def test_similarity_join_finds_what_brute_force_finds(spark):
    rng = random.Random(2)
    texts = ODD + [prose(rng, 80) for _ in range(40)]
    for text in texts[-20:]:
        words = text.split()
        words[rng.randrange(80)] = "changed"
        texts += [" ".join(words), text.upper() + "!"]
    sets = [set(jaccard.shingles(jaccard.words_of(t)).tolist()) for t in texts]
    near = lambda a, b: (not a and not b) or len(a & b) >= 0.8 * len(a | b)
    want = [sum(near(a, b) for b in sets) - 1 for a in sets]
    got = jaccard.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_links for r in got] == want
    assert all(r.class_id <= r.doc_id for r in got)
    assert jaccard.near_duplicates(table(spark, texts).limit(0)).count() == 0


def test_large_buckets_are_compared_in_tiles(spark, monkeypatch):
    rng = random.Random(3)
    base = prose(rng, 100).split()
    texts = [" ".join(base[:i] + [f"w{i}"] + base[i + 1:]) for i in range(60)]
    monkeypatch.setattr(jaccard, "TILE", 16)
    monkeypatch.setattr(jaccard, "SMALL", 8)
    got = jaccard.near_duplicates(table(spark, texts)).collect()
    assert {r.n_links for r in got} == {59} and {r.class_id for r in got} == {0}


def test_groups_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(12)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r.id: r.component for r in tables.linked_groups(edges).collect()}
    assert got == {**{i: 0 for i in range(13)}, 100: 90, 90: 90}


def test_vectors_link_as_in_double_precision(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 16))
    x[60:] = x[:60] + rng.normal(size=(60, 16)) * 0.32
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    got = {r.vec_id: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= embeddings.THRESHOLD
    assert [got[i].n_links for i in range(120)] == (links.sum(1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in (200, 201, 202, 203))


def test_packing_loses_no_token_and_little_room(spark):
    rng = random.Random(5)
    texts = ODD + [prose(rng, rng.choice([5, 50, 900, 3000])) for _ in range(60)]
    rows = packing.pack(table(spark, texts), tokenize.read_vocabulary(), capacity=1024).collect()
    places, pieces = {}, {}
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    for spans in [*places.values(), *([p[:2] for p in x] for x in pieces.values())]:
        at = 0
        for start, length in sorted(spans):
            assert start == at
            at += length
    assert all(sum(p[1] for p in x) == x[0][2] for x in pieces.values()) and len(pieces) == len(texts)
    used = [sum(length for _, length in x) for x in places.values()]
    assert max(used) <= 1024 and sum(used) > 0.97 * 1024 * len(used)
    assert packing.closest_fill({7: 2, 5: 1, 3: 1}, 12) == {7: 1, 5: 1}


def test_field_equals_enumeration():
    import itertools
    rng = np.random.default_rng(6)
    emission, first, arcs = rng.normal(size=10), np.zeros(10, bool), np.exp(rng.normal(size=(2, 2)))
    first[[0, 4]] = True
    got, _ = crf.marginals(emission, first, arcs)
    for start, stop in ((0, 4), (4, 10)):
        paths = [*itertools.product((0, 1), repeat=stop - start)]
        weight = np.array([np.exp(np.dot(p, emission[start:stop])) * np.prod([arcs[a, b] for a, b in zip(p, p[1:])]) for p in paths])
        assert np.allclose(got[start:stop], weight @ np.array(paths) / weight.sum())


def test_texts_are_scored_in_portions_of_bounded_length():
    texts = ["ab", None, "c" * 5, "", "d"]
    assert list(toxicity.portions(texts, 3)) == [["ab", None, "c" * 5], ["", "d"]]
    assert list(toxicity.portions([])) == []


def test_toxicity_and_quality_on_held_out_rows(spark):
    rng = random.Random(7)
    texts, labels = [], []
    for i in range(400):
        words, toxic, good = prose(rng, 60).split(), i % 4 == 0, i % 5 > 0
        if toxic:
            words[rng.randrange(60)] = words[rng.randrange(60)] = "vileword"
        texts.append(" ".join(words if good else [w + "$$$" for w in words]))
        labels.append((i, int(toxic), int(good)))
    docs, known = table(spark, texts + ODD), spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    model = toxicity.fit_toxicity(docs, known.where("doc_id < 300"))
    rows = docs.select("doc_id", "text", toxicity.toxicity(docs, model).alias("t")).orderBy("doc_id").collect()
    assert np.mean([(r.t.score >= 0.5) == bool(labels[r.doc_id][1]) for r in rows[300:400]]) > 0.97
    assert all("vileword" in r.text[s.start:s.stop] for r in rows[:400] for s in r.t.spans if labels[r.doc_id][1])
    score = quality.quality(docs, quality.fit_quality(docs, known.where("doc_id < 300")))
    rows = docs.select("doc_id", score.alias("q")).orderBy("doc_id").collect()
    assert np.mean([(r.q >= 0.5) == bool(labels[r.doc_id][2]) for r in rows[300:400]]) > 0.97
    assert all(0 <= r.q <= 1 for r in rows)
    nothing = known.limit(0)
    assert docs.where(toxicity.toxicity(docs, toxicity.fit_toxicity(docs, nothing))["score"] < 0.5).count() == len(texts + ODD)
    assert docs.where(quality.quality(docs, quality.fit_quality(docs, nothing)) >= 0.5).count() == len(texts + ODD)


def test_offensive_words_of_later_documents_have_weight(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "FIELD_ROWS", 60)
    rng = random.Random(12)
    # Both offensive words are made up for the test.
    texts = [prose(rng, 30) + ("" if i % 2 else " vileword" if i < 200 else " grimterm") for i in range(400)]
    known = spark.createDataFrame([(i, 1 - i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), known)
    assert all(toxicity.tag([f"ba lo {word} ti"], model)[1] == [[(6, 14)]] for word in ("vileword", "grimterm"))


def test_archives_round_trip_and_revisit(spark):
    rows = [(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u\r\nX: y", None), (4, "v", ""), (5, "w", "\r\n\r\nbody\r\n\r\n")]
    got = {r.page_id: r for r in warc.read_members(*warc.archive_pages(
        spark.createDataFrame(rows, "page_id long, url string, html string"))).collect()}
    for key, _, html in rows:
        payload = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(payload), warc.digest(payload))
    assert {k: r.refers_to for k, r in got.items()} == {1: None, 2: None, 3: 1, 4: 2, 5: None}


def test_articles_are_found_in_new_layouts(spark):
    rng = random.Random(8)
    lines = [prose(rng, 12).capitalize() + "." for _ in range(50)]
    shown = spark.createDataFrame([(i, "<p>" + "</p><p>".join(lines) + "</p>") for i in range(3)] + [(9, None)], "page_id long, html string")
    forest = pages.fit_extractor(shown)
    nodes = pages.Nodes(marked=True)
    for _ in range(100):
        nodes.read(pages.compose(rng, lines))
    kept, owner = nodes.keep(forest.log_odds(nodes.features())), np.array([n for n, _ in nodes.texts])
    assert (kept[owner] == (np.array(nodes.mark)[owner] == 1)).mean() > 0.97
    assert all(kept[p] for p, k in zip(nodes.parent, kept) if k and p >= 0)
    page = "<nav><a>menu</a></nav><article><h1>A &amp; b</h1><p>One<b>two</b>\n three.<br>Four<p>five</article><footer>end</footer>"
    assert pages.extract([page, None, ""], forest) == ["A & b Onetwo three. Four five", "", ""]


def test_licenses_by_rule(spark):
    wrapped = "\n".join(" * " + licenses.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-as-is"))
    texts = [wrapped, "Some text\nReleased under the MIT License.\nMore", licenses.SENTENCES["bsd-grant"], None, "",
             " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))]
    got = [r.licenses for r in licenses.licenses(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [["MIT"], ["MIT"], [], [], [], ["BSD-3-Clause"]]


def test_hidden_elements_end_where_they_do():
    def shown(html):
        nodes = pages.Nodes()
        nodes.read(html)
        return " ".join(text for _, text in nodes.texts)
    for tag in ("<svg-icon></svg-icon>", "<button-group></button-group>", "<title-bar></title-bar>", "<svg/>", '<math class="a" />',
                "<button>", "<object data='a'>", "<svg><title/><svg>x</svg>x</svg>", "<SVG>x</svg >", "</button>",
                "<button>x</button>", "<select><option>x</select>", "<script>'<p>x'</script>", "<style>x</style>"):
        assert shown(f"<nav>{tag}</nav><p>One</p><svg><path/>x</svg><p>two") == "One two", tag
    assert shown("<button><p>One</p><button>x</button><p>two") == "One two"
    assert shown("<p>One <button>x</button>two</p><script>x<p>x") == "One two"


# The notices as their licenses give them; names and years are made up for the test.
NOTICES = {
    "MIT": """Copyright (c) 2020 A. Holder

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY.""",
    "ISC": """Copyright (c) 2020 A. Holder

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES.""",
    "BSD-2-Clause": """Copyright (c) 2020, A. Holder

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
    "Apache-2.0": """Copyright 2020 A. Holder

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License.""",
    "GPL-3.0": """Copyright (C) 2020  A. Holder

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
NOTICES["GPL-2.0"] = (NOTICES["GPL-3.0"].replace("software: you", "software; you")
                      .replace("Foundation, either version 3", "Foundation; either version 2"))


NOTICES["BSD-4-Clause"] = NOTICES["BSD-2-Clause"] + """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement: This product includes software
   developed by the Example Organisation.

4. Neither the name of the Example Organisation nor the names of its
   contributors may be used to endorse or promote products derived from this
   software without specific prior written permission.
"""
NOTICES["AGPL-3.0"] = NOTICES["GPL-3.0"].replace("GNU General", "GNU Affero General")
NOTICES["LGPL-3.0"] = NOTICES["GPL-3.0"].replace("GNU General", "GNU Lesser General").replace("This program is free", "Example Library is free")
NOTICES["LGPL-2.1"] = NOTICES["LGPL-3.0"].replace("version 3", "version 2.1")

# Statements as projects write them; the projects are made up for the test.
STATEMENTS = [
    (NOTICES["BSD-3-Clause"].replace("the copyright holder", "Some Org, Inc."), ["BSD-3-Clause"]),
    ("The tool is small and has been released under the MIT license since 2019.", ["MIT"]),
    ("You may use it: the code is licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["MIT", "Apache-2.0"]),
    ("The module is distributed under the terms of the GNU Lesser General Public License version 3.", ["LGPL-3.0"]),
    ("Photos are shared under a CC BY-SA 4.0 license, as before.", ["CC-BY-SA-4.0"]),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */\nint x;", ["GPL-2.0"]),
    ("# SPDX-License-Identifier: (MIT OR Apache-2.0)\nAND then", ["MIT", "Apache-2.0"]),
    ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", ["GPL-3.0"]),
    ("                                 Apache License\n                           Version 2.0, January 2004\n"
     "                        http://www.apache.org/licenses/\n\n   TERMS AND CONDITIONS", ["Apache-2.0"]),
    (NOTICES["MIT"].replace("\n\nTHE SOFTWARE", "\n\nOne. Two. Three. Four. Five.\n\nTHE SOFTWARE"), ["MIT"]),
    ("The driver's license was issued under the old law, and MIT students shared a room.", []),
    ("We compare the MIT license with the GPL version 3.", []),
]


def test_licenses_as_projects_state_them(spark):
    got = licenses.licenses(table(spark, [text for text, _ in STATEMENTS])).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [want for _, want in STATEMENTS]


def test_every_license_is_found_by_its_notice(spark):
    cases = [(text, license_) for license_, text in NOTICES.items()]
    for mark in (" *", "#", "//"):
        cases += [("\n".join(f"{mark} {line}".rstrip() for line in text.split("\n")), license_) for text, license_ in cases[:len(NOTICES)]]
    cases += [(" ".join(text.split("A. Holder")[-1].split()), license_) for text, license_ in cases[:len(NOTICES)]]
    cases += [(text.replace("http://", "https://"), license_) for text, license_ in cases if license_ == "Apache-2.0"]
    short = [(license_, order[0]) for license_, order in licenses.RULES if len(order) == 1]
    cases += [(f"Some text\n{licenses.SENTENCES[name]}\nMore", license_) for license_, name in short]
    assert {license_ for _, license_ in cases} == {license_ for license_, _ in licenses.RULES}
    # Another license that shares a part of a known sentence.
    cases.append((NOTICES["GPL-3.0"].replace("GNU General", "GNU Unheard General"), None))
    got = licenses.licenses(table(spark, [text for text, _ in cases])).orderBy("doc_id").collect()
    assert [r.licenses for r in got] == [[license_] if license_ else [] for _, license_ in cases]


def test_fingerprints_are_free_of_context(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 3)
    rng = random.Random(9)
    texts = ["" if t is None else t for t in ODD] + [prose(rng, 40) for _ in range(6)]
    got = fingerprints.with_next(table(spark, texts), "doc_id", "text", "next").orderBy("doc_id").collect()
    assert [r.next for r in got] == texts[1:] + texts[:1]
    shared = prose(rng, 30)
    before = prose(rng, 7) + " 🙂 "
    rows = table(spark, [shared, before + shared]).withColumn("c", fingerprints.characters(fingerprints.F.col("text")))
    rows = rows.withColumn("h", fingerprints.inner_hashes("c")).orderBy("doc_id")
    a, b = ([(x.hash, x.at) for x in r.a] for r in rows.select(fingerprints.anchors("c", "h").alias("a")).collect())
    assert a and {(h, at + len(before)) for h, at in a} <= set(b)


def test_anchors_follow_from_inner_hashes_that_are_made_once(spark):
    rng = random.Random(12)
    texts = ODD + ["a b c d e f", "zzzzzzzzzzz", "zzzzzzzzzzzz", "abcdefghijklm"] + [prose(rng, 30) for _ in range(5)]
    rows = table(spark, texts).withColumn("c", fingerprints.characters(fingerprints.F.coalesce("text", fingerprints.F.lit(""))))
    rows = rows.withColumn("h", fingerprints.inner_hashes("c")).withColumn("a", fingerprints.anchors("c", "h"))
    for r in rows.select("c", "h", "a").collect():
        n = len(r.c) // fingerprints.WIDTH
        assert len(r.h) == (n - fingerprints.S + 1 if n >= fingerprints.K else 0)
        at = [i for i in range(len(r.h) - 4) if min(r.h[i], r.h[i + 4]) <= min(r.h[i + 1:i + 4])]
        assert [x.at for x in r.a] == (at or [0] * (n > 0))
    plan = fingerprints.with_fingerprint(table(spark, texts))._jdf.queryExecution().optimizedPlan().toString()
    assert "AS _inner" not in plan and plan.count("sequence(1,") == 1


def test_short_texts_have_fingerprints_of_their_own(spark):
    rng = random.Random(11)
    short = [f"{prose(rng, n)} end" for n in (4, 5, 6, 7) for _ in range(10)]
    short = [t for t in short if len(t) >= 32]
    texts = ["a", "b", " ", "日本", "one two", "one two three four", "", None] + short + [t[:len(t) // 2 + 1] + "#" * 9 for t in short]
    got = [r.fingerprint for r in fingerprints.with_fingerprint(table(spark, texts)).orderBy("doc_id").collect()]
    assert [not f for f in got] == [not t for t in texts]
    assert len({tuple(f) for f in got[:7]}) == 7
    assert len(short) > 5 and all(set(a) & set(b) for a, b in zip(got[8:], got[8 + len(short):]))


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(10)
    texts = [prose(rng, 60) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts + texts[:5])],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in got.collect()} == set(range(30))
    assert trees.fit(np.arange(20.0)[:, None], np.arange(20) > 9).log_odds(np.array([[1.0], [15.0]]))[1] > 0
