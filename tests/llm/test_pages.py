"""Main texts of hand-written pages in layouts that sites use.

All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from vigil.llm import pages

A = ("The river rose again last night and reached the old mill before dawn. Nobody was hurt, but two roads stay closed.",
     "Engineers expect the water to fall by the end of the week. Until then, the ferry runs every hour and takes cars as well.",
     "The mill itself has stood there for three centuries. Its wheel was last repaired after the great flood, when half the town lent a hand.")
P = "".join(f"<p>{a}</p>" for a in A)
TEXT = " ".join(A)
MENU = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li><li><a href="/c">Contact us</a></li></ul>'
FOOT = "<footer><p>&copy; 2020 The Daily Page. All rights reserved.</p></footer>"
SIDE = '<h3>Most read</h3><ul><li><a href="/1">Ten ways to cook rice</a></li><li><a href="/2">A walk by the sea</a></li></ul>'
SAID = "<h3>2 comments</h3><div class='comment'><p>I live there and it was loud.</p></div><div class='comment'><p>Thanks for the report!</p></div>"

LAYOUTS = {
    "plain": f"<nav>{MENU}</nav><article>{P}</article>{FOOT}",
    "body has sidebar": f'<body class="home has-sidebar"><nav>{MENU}</nav><article>{P}</article><aside>{SIDE}</aside>{FOOT}</body>',
    "comments open": f'<body class="single-post comments-open"><nav>{MENU}</nav><article>{P}</article>{FOOT}</body>',
    "page with sidebar": f'<nav>{MENU}</nav><div class="page-with-sidebar"><article>{P}</article></div>{FOOT}',
    "number in data attribute": f'<nav>{MENU}</nav><div data-article-id="5"><article>{P}</article></div>{FOOT}',
    "word in data attribute": f'<nav>{MENU}</nav><div data-article="story"><article data-article=>{P}</article></div>{FOOT}',
    "main": f"<header><nav>{MENU}</nav></header><main>{P}</main>{FOOT}",
    "nested frames": f'<div id="wrapper"><div class="container"><nav>{MENU}</nav><div class="row"><div class="col-8"><article>{P}</article></div><div class="col-4 sidebar">{SIDE}</div></div></div></div>{FOOT}',
    "content class": f'<div class="menu">{MENU}</div><div class="post-content">{P}</div><div class="footer">The Daily Page</div>',
    "sidebar first": f'<div class="sidebar">{SIDE}</div><div id="content">{P}</div>{FOOT}',
    "comments after": f'<nav>{MENU}</nav><article>{P}</article><section id="comments">{SAID}</section>{FOOT}',
    "comments open and given": f'<body class="comments-open"><nav>{MENU}</nav><article>{P}</article><section class="comments">{SAID}</section>{FOOT}</body>',
    "cookie notice": f'<div class="cookie-notice"><p>We use cookies to make this site better.</p></div><nav>{MENU}</nav><article>{P}</article>{FOOT}',
    "advert inside": f'<nav>{MENU}</nav><article><p>{A[0]}</p><div class="advert"><p>Buy two, get one free!</p></div><p>{A[1]}</p><p>{A[2]}</p></article>{FOOT}',
    "form after": f'<nav>{MENU}</nav><article>{P}</article><form><p>Sign up for our letter</p><input name=m></form>{FOOT}',
    "camel case": f'<div class="navBar">{MENU}</div><div class="articleBody">{P}</div><div class="siteFooter">The Daily Page</div>',
    "unclosed paragraphs": f"<nav>{MENU}</nav><article>{''.join('<p>' + a for a in A)}</article>{FOOT}",
    "no html end": f"<html><body><nav>{MENU}</nav><article>{P}",
    "script between": f"<nav>{MENU}</nav><article><p>{A[0]}</p><script>var a = '<p>no</p>';</script><p>{A[1]}</p><p>{A[2]}</p></article>{FOOT}",
    "related inside": f'<nav>{MENU}</nav><article>{P}<aside class="related">{SIDE}</aside></article>{FOOT}',
    "left sidebar frame": f'<div class="layout sidebar-left"><div class="sidebar">{SIDE}</div><main class="main">{P}</main></div>{FOOT}',
    "header open frame": f'<div class="no-header with-banner"><nav>{MENU}</nav><article class="post">{P}</article></div>{FOOT}',
}


@pytest.fixture(scope="module")
def forest(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice(["ba", "lo", "ti", "ren", "su"]) for _ in range(rng.randint(1, 4)))
    lines = [" ".join(word() for _ in range(12)).capitalize() + "." for _ in range(60)]
    shown = [(f"<p>{' '.join(lines)}</p>",)] * 5 + [(f"<p>{' '.join(lines[:9])}</p>",), (None,)]
    return pages.fit_extractor(spark.createDataFrame(shown, "html string"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_article_of_layout(forest, name):
    assert pages.extract([LAYOUTS[name]], forest) == [TEXT]
