"""Main text of web pages, by boosted trees over the nodes of the document tree.

Every block element is a node with features of its subtree (text, links, density),
its tag and attribute words, its depth, its ancestors and its siblings.  The trees
give each node log odds of belonging to the article.  Decoding then picks the set of
nodes with the highest sum in which no node stays without its parent, so an article
never loses its frame and a menu never keeps a stray entry.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import trees
from vigil.llm.memo import Memo, received, share
from vigil.sources.tables import read_table

SAMPLE_PAGES = 200     # pages that lend their words to the training layouts, at most
LAYOUTS = 1000         # training pages composed from them
# What class, id and role words say about a node, and the tags that say the same.
ROLES = {
    "content": "article content contents post entry story main maincontent body text prose",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toc tabs",
    "head": "header masthead top",
    "foot": "footer copyright colophon bottom contentinfo legal",
    "side": "sidebar aside side rail widget widgets related recommended popular complementary",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion banner",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe",
    "comment": "comment comments reply replies discussion disqus respond",
    "form": "form search login signup register contact",
    "social": "share sharing social follow tags byline author meta",
    "hidden": "hidden invisible",
}
TAG_ROLES = {"article": "content", "main": "content", "nav": "menu", "menu": "menu", "header": "head", "footer": "foot",
             "aside": "side", "form": "form", "fieldset": "form", "dialog": "notice"}
KINDS = {"heading": "h1 h2 h3 h4 h5 h6", "paragraph": "p blockquote pre figcaption", "list": "ul ol dl", "item": "li dt dd",
         "table": "table thead tbody tr td th"}
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q s samp "
             "small source span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.  Those of the first kind hold no tags
# and run to the end of the page if unclosed; those of the second hide nothing then.
RAW = "script|style|title|textarea"
HIDING = set("template noscript svg iframe object select button canvas math".split())
MARK = " data-article="  # followed by 1 or 0 on training pages
SILENT = HIDING | set(RAW.split("|"))
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + RAW + r")(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
# What an opening tag ends without its closing tag.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

_role_bits = {w: 1 << k for k, words in enumerate(ROLES.values()) for w in words.split()}
_tag_bits = {t: 1 << list(ROLES).index(r) for t, r in TAG_ROLES.items()}
_kind = {t: k + 1 for k, tags in enumerate(KINDS.values()) for t in tags.split()}


def _attributes(text: str) -> int:
    """Role bits of a tag's attributes."""
    bits = 0
    for name, *values in ATTRIBUTE.findall(text):
        words = re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(values)).lower())
        bits |= sum({_role_bits.get(w, 0) for w in (*words, name.lower() if name.lower() == "hidden" else "")})
    return bits


_attribute_memo = Memo(_attributes, 50_000, 200)


def _hidden(tags: list[re.Match]) -> dict[int, int]:
    """Where each closed element that hides its content starts and ends."""
    ends: dict[int, int] = {}
    open_: dict[str, list[int]] = {tag: [] for tag in HIDING}
    for m in tags:
        tag = m[3] and m[3].lower()
        if tag not in HIDING:
            continue
        if m[2]:
            if open_[tag]:
                ends[open_[tag].pop()] = m.end()
        elif not (tag in ("svg", "math") and m[4].endswith("/")):
            open_[tag].append(m.start())
    return ends


class Nodes:
    """The block elements of several pages in page order, and their texts.

    ``marked`` pages are composed for training: MARK tells there what is article."""

    def __init__(self, marked: bool = False):
        self.marked = marked
        self.parent, self.depth, self.bits, self.kind, self.mark = [], [], [], [], []
        self.texts: list[tuple[int, str]] = []   # node, text of one block
        self.link: list[int] = []                # characters of that text in links
        self.ends: list[tuple[int, int]] = []    # nodes and texts up to the end of each page

    def add(self, tag: str, attributes: str, parent: int) -> int:
        bits = _attribute_memo[attributes] if attributes else 0
        mark = int(attributes.split(MARK)[1][0]) if self.marked and MARK in attributes else -1
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.bits.append(bits | _tag_bits.get(tag, 0))
        self.kind.append(_kind.get(tag, 0))
        self.mark.append(mark if mark >= 0 or parent < 0 else self.mark[parent])
        return len(self.parent) - 1

    def read(self, html: str | None) -> None:
        """Add a page.  Missing and stray tags are borne as browsers bear them."""
        html = html or ""
        open_ = [("", self.add("", "", -1))]
        block, linked, in_link, at = [], 0, False, 0

        def close():
            nonlocal linked
            text = " ".join("".join(block).split())
            if text:
                self.texts.append((open_[-1][1], text))
                self.link.append(min(linked, len(text)))
            block.clear()
            linked = 0

        tags = list(MARKUP.finditer(html))
        hidden = _hidden(tags)
        for m in tags:
            if m.start() < at:
                continue
            if m.start() > at:
                text = html[at:m.start()]
                block.append(unescape(text) if "&" in text else text)
                linked += len(text) * in_link
            at = m.end()
            tag = m[3]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in SILENT:
                at = hidden.get(m.start(), at)
            elif tag in INLINE:
                in_link = (not m[2]) if tag == "a" else in_link
            elif tag == "br":
                block.append(" ")
            elif m[2]:
                close()
                if any(t == tag for t, _ in open_):
                    while open_.pop()[0] != tag:
                        pass
                in_link = False
            else:
                close()
                ends = ENDS.get(tag, ())
                if open_[-1][0] == "p" or open_[-1][0] in ends:
                    open_.pop()
                    if open_[-1][0] in ends:
                        open_.pop()
                if tag not in EMPTY and tag not in ("html", "head"):
                    open_.append((tag, self.add(tag, m[4], open_[-1][1])))
        if at < len(html):
            block.append(unescape(html[at:]))
        close()
        self.ends.append((len(self.parent), len(self.texts)))

    def levels(self) -> list[np.ndarray]:
        """The nodes by depth, the roots first."""
        depth = np.array(self.depth, int)
        order = np.argsort(depth, kind="stable")
        return np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)

    def features(self) -> np.ndarray:
        n, parent, bits = len(self.parent), np.array(self.parent), np.array(self.bits)
        roots = parent < 0
        up = np.where(roots, np.arange(n), parent)
        owner = np.array([t[0] for t in self.texts], int)
        sizes = np.array([len(t[1]) for t in self.texts], float)
        own = np.bincount(owner, sizes, n)
        total = np.stack([own, np.bincount(owner, self.link, n), np.bincount(owner, minlength=n), np.ones(n)], 1)
        above, levels = np.zeros(n, int), self.levels()
        for level in levels[:0:-1]:
            np.add.at(total, parent[level], total[level])
        for level in levels[1:]:
            above[level] = above[parent[level]] | bits[parent[level]]
        text, link, blocks, nodes = total.T
        page = np.repeat([k for k, (e, _) in enumerate(self.ends)], np.diff([0, *(e for e, _ in self.ends)]))
        whole = text[roots][page]
        count = np.bincount(up, ~roots, n)[up]
        order = np.arange(n) - up
        density = link / np.maximum(text, 1)
        kind = np.array(self.kind)
        flags = [(b >> k) & 1 for b in (bits, bits[up], above) for k in range(len(ROLES))]
        return np.stack([
            *flags, *(kind == k for k in range(1, len(KINDS) + 1)), *(kind[up] == k for k in (3, 4)),
            np.log1p(text), np.log1p(own), density, density[up], text / np.maximum(whole, 1), text[up] / np.maximum(whole, 1),
            np.log1p(text / np.maximum(blocks, 1)), np.log1p(text[up] / np.maximum(blocks[up], 1)), text / nodes,
            np.array(self.depth), np.log1p(count), order / np.maximum(nodes[up], 1)], 1).astype(np.float32)

    def keep(self, log_odds: np.ndarray) -> np.ndarray:
        """The best set of nodes in which every node's parent is kept."""
        parent, gain, levels = np.array(self.parent), log_odds.copy(), self.levels()
        for level in levels[:0:-1]:
            np.add.at(gain, parent[level], np.maximum(gain[level], 0))
        kept = gain > 0
        for level in levels[1:]:
            kept[level] &= kept[parent[level]]
        return kept


def extract(pages: list[str | None], forest: trees.Forest) -> list[str]:
    """The main text of each page: its kept blocks in order, joined by spaces."""
    nodes, out, start = Nodes(), [], 0
    for html in pages:
        nodes.read(html)
    if not pages:
        return out
    kept = nodes.keep(forest.log_odds(nodes.features()))
    for _, end in nodes.ends:
        out.append(" ".join(text for node, text in nodes.texts[start:end] if kept[node]))
        start = end
    return out


def compose(rng: random.Random, sentences: list[str]) -> str:
    """A page in a random layout whose article is marked."""
    say = lambda low, high: " ".join(rng.choice(sentences) for _ in range(rng.randint(low, high)))
    few = lambda: " ".join(rng.choice(sentences).split()[:rng.randint(1, 4)])
    link = lambda: f'<a href="#">{few()}</a>'

    def named(role: str, tags: str, inside: str, mark: str = "") -> str:
        tag = rng.choice(tags.split())
        word = f' {rng.choice(["class", "id"])}="{rng.choice(ROLES[role].split())}"' if rng.random() < 0.8 or tag == "div" else ""
        return f"<{tag}{word}{mark}>{inside}</{tag}>"
    links = lambda: "<ul>" + "".join(f"<li>{link()}</li>" for _ in range(rng.randint(2, 9))) + "</ul>"
    short = lambda: rng.choice([lambda: say(1, 3), lambda: f"<p>{say(1, 3)}</p>", links,
                                lambda: f"<h3>{few()}</h3><p>{say(1, 2)}</p>"])()
    comments = lambda: f"<h3>{few()}</h3>" * rng.randint(0, 1) + "".join(
        rng.choice(["<div class=\"comment\"><p>{}</p></div>", "<p>{}</p>", "<li>{}</li>"]).format(say(1, 5))
        for _ in range(rng.randint(1, 6)))
    apart = [lambda: named("advert", "div div aside", short()), lambda: named("side", "aside div", short() + short()),
             lambda: named("notice", "div section dialog", short()), lambda: named("social", "div ul", link() + link()),
             lambda: named("form", "form div", f"<p>{few()}</p><input>{few()}"), lambda: named("comment", "section div", comments())]

    def part() -> str:
        draw = rng.random()
        if draw < 0.08:
            return f"<h2>{few()}</h2>"
        if draw < 0.13:
            return "<ul>" + "".join(f"<li>{say(1, 2)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        if draw < 0.17:
            return f"<blockquote><p>{say(1, 3)}</p></blockquote>"
        if draw < 0.20:
            return rng.choice(apart)().replace(">", f"{MARK}0>", 1)
        return f"<p>{rng.choice(['', '', '<b>'])}{few() if rng.random() < 0.1 else say(1, rng.choice([1, 12]))}</p>"
    title = f"<h1>{rng.choice([few(), say(1, 1)])}</h1>"
    body = (f"<header>{title}</header>" if rng.random() < 0.2 else title) + "".join(part() for _ in range(rng.choice([1, 1, 2, 4, 8, 16, 30])))
    if rng.random() < 0.2:
        body = f"<div>{body}</div>"
    article = named("content", "article article main div section", body, f"{MARK}1")
    before = [named("menu", "nav nav div", links())] * (rng.random() < 0.9) + [named("head", "header div", few() + links() * rng.randint(0, 1))] * (rng.random() < 0.4)
    rng.shuffle(before)
    before += [rng.choice(apart)() for _ in range(rng.randint(0, 2))]
    after = [rng.choice(apart)() for _ in range(rng.randint(0, 3))] + [named("foot", "footer footer div", rng.choice(["{}", "<p>{}</p>", "<div><p>{}</p></div>"]).format(f"&copy; {say(1, 2)}") + links() * (rng.random() < 0.2))] * (rng.random() < 0.9)
    # Frames around everything often say what the page has, not what they are.
    words = [w for role in ROLES if role != "hidden" for w in ROLES[role].split()]
    state = lambda: " ".join(rng.choice(["has-{}", "with-{}", "no-{}", "{}-open", "{}-left", "{}"]).format(rng.choice(words))
                             for _ in range(rng.randint(1, 3)))
    frame = lambda inside: f'<div{rng.choice(["", f""" class="{state()}" """])}>{inside}</div>'
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        article = frame(article)
    page = "".join(before) + article + "".join(after)
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = frame(page)
    return f'<html><body{rng.choice(["", f""" class="{state()}" """])}>{page}</body></html>'


def fit_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES, layouts: int = LAYOUTS, seed: int = 5) -> trees.Forest:
    """Fit the trees on composed pages whose articles are known.

    Pages carry no labels, so ``layouts`` training pages are laid out in the ways that
    sites do it, with sentences from at most ``sample`` of ``pages`` (those with the
    smallest hashed contents)."""
    hashed = pages.where("html is not null").select("html", F.xxhash64("html").alias("hash"))
    # Numbers first: pages may be long, and one may fill much of the table.
    chosen = [r[0] for r in hashed.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    rows = hashed.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("html").alias("html")).orderBy("hash").select("html").collect()
    words = Nodes()
    for r in rows:
        words.read(r[0])
    sentences = sorted({s for _, t in words.texts for s in re.split(r"(?<=[.!?]) ", t) if len(s) > 20}) or ["A line of text."]
    rng, nodes = random.Random(seed), Nodes(marked=True)
    for _ in range(layouts):
        nodes.read(compose(rng, [s.replace("<", " ").replace("&", " ") for s in rng.sample(sentences, min(40, len(sentences)))]))
    # What leads to the article belongs to it, or it would lose its frame.
    label = np.array(nodes.mark) == 1
    parent = np.array(nodes.parent)
    for level in nodes.levels()[:0:-1]:
        np.logical_or.at(label, parent[level], label[level])
    return trees.fit(nodes.features(), label.astype(float))


def main_text(pages: DataFrame, forest: trees.Forest, html: str = "html") -> Column:
    """A column with each page's main text; null and empty pages have an empty one."""
    shared = share(pages.sparkSession, forest)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = []
            for start in range(0, len(batch), 500):
                found += extract(batch[start:start + 500].to_pylist(), received(shared))
            yield pa.array(found, pa.string())
    return texts(F.col(html))


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (pages.select("page_id", "url", main_text(pages, fit_extractor(pages)).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
