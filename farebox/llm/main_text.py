"""Main text of web pages: the article without menus, adverts, notices and comments.

The labeller is trained on page layouts that this module puts together from
common ways to mark up the parts of a page, so each block's role is known.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.html_blocks import blocks
from farebox.llm.labeller import Labeller
from farebox.llm.tables import read_table

LAYOUTS = 700

# Elements that hold the article, and those that hold each part around it.
ARTICLES = ["<article>", "<main>", '<div class="content">', '<div id="content">', '<div class="post-content">', '<div class="entry">', '<div class="article-body">', '<section class="story">', '<div class="text">', '<main id="main"><article class="post">', '<div role="main">', "<div>", ""]
AROUND = {
    "menu": ["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="breadcrumbs">', '<div class="topbar">', '<nav class="main-menu">'],
    "header": ["<header>", '<div class="header">', '<div id="masthead">', '<div class="logo">', '<div class="site-header">'],
    "footer": ["<footer>", '<div class="footer">', '<div id="footer">', '<div class="copyright">', '<div class="site-footer">'],
    "side": ["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">', '<section class="recommended">', '<div class="popular-posts">'],
    "notice": ['<div class="cookie-notice">', '<div class="notice">', '<div id="cookies">', '<div class="consent">', '<div class="alert">', '<div class="banner">', '<div role="alert">', '<div class="popup">', '<div class="paywall">'],
    "advert": ['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="advertisement">', '<div class="sponsored">', '<div class="promo">', '<aside class="ad-box">', '<div id="ad-1">'],
    "form": ["<form>", '<form class="search">', '<div class="newsletter"><form>', '<form id="login">', '<div class="subscribe">'],
    "comments": ['<div class="comments">', '<section id="comments">', '<ol class="commentlist">', '<div class="comment">', '<div id="disqus">', '<section class="reader-comments">', '<div class="responses">', '<div class="discussion">'],
    "share": ['<div class="share">', '<ul class="social">', '<div class="tags">', '<div class="author-box">', '<div class="pagination">'],
}
PHRASES = {
    "menu": ["Home", "About", "Contact", "News", "Products", "Login", "Archive"],
    "header": ["Skip to content", "Welcome", "Daily", "Menu"],
    "footer": ["© 2023", "All rights reserved.", "Privacy", "Terms of use", "Imprint"],
    "side": ["Related articles", "Most read", "Popular", "More from this site", "See also"],
    "notice": ["We use cookies.", "Accept all", "This site uses cookies to improve your visit.", "Please enable JavaScript."],
    "advert": ["Advertisement", "Sponsored", "Buy now", "Special offer"],
    "form": ["Subscribe", "Send", "Your e-mail", "Search", "Sign up"],
    "comments": ["Reply", "wrote:", "Great article, thanks!", "2 days ago", "Leave a comment"],
    "share": ["Share", "Tweet", "Tags:", "Next", "Previous"],
}


class Layout:
    """A made-up page and the texts on it that belong to the article."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.main: set[str] = set()
        r, before, after = self.random, [], []
        for part in ("header", "menu", "notice", "advert", "menu", "side", "form"):
            before += [self.around(part)] * (r.random() < 0.4)
        for part in ("share", "comments", "side", "advert", "form", "notice", "menu", "footer"):
            after += [self.around(part)] * (r.random() < (0.8 if part == "footer" else 0.4))
        r.shuffle(before)
        self.html = "<html><body>" + "".join(before) + self.article() + "".join(after) + "</body></html>"

    def words(self, low: int, high: int) -> str:
        r = self.random
        marks = r.choice(["", "", "", "", "###", "&&", "***"])
        made = ["".join(r.choice("bcdfghklmnprstvwz") + r.choice("aeiouéü") for _ in range(r.randint(1, 4))) + marks for _ in range(r.randint(low, high))]
        return " ".join(made).capitalize() + "."

    @staticmethod
    def wrapped(opening: str, inner: str) -> str:
        tags = [x.split()[0] for x in opening.strip("<>").split("><") if x]
        return opening + inner + "".join(f"</{tag}>" for tag in reversed(tags))

    def said(self, low: int, high: int) -> str:
        text = self.words(low, high)
        self.main.add(text)
        return text

    def article(self) -> str:
        r = self.random
        out = []
        if r.random() < 0.85:
            title = f"<h1>{self.said(1, 12)}</h1>"
            out.append(r.choice([title, title, title, f"<header>{title}</header>"]))
        for _ in range(r.choice([1, 2, 3, 5, 8, 14, 25])):
            kind = r.random()
            if kind < 0.7:
                mark = r.choice(["{}", "{}", "{}", "<b>{}</b>", "<b>{}<br>", '<a href="/x">{}</a>'])
                out.append("<p>" + mark.format(self.said(1, r.choice([5, 20, 80]))) + r.choice(["</p>", "</p>", "</p>", ""]))
            elif kind < 0.78:
                out.append(f"<h2>{self.said(1, 6)}</h2>")
            elif kind < 0.86:
                out.append("<ul>" + "".join(f"<li>{self.said(1, 15)}</li>" for _ in range(r.randint(1, 6))) + "</ul>")
            elif kind < 0.9:
                out.append(f"<blockquote>{self.said(5, 40)}</blockquote>")
            elif kind < 0.93:
                rows = ("".join(f"<td>{self.said(1, 4)}</td>" for _ in range(3)) for _ in range(r.randint(1, 4)))
                out.append("<table>" + "".join(f"<tr>{row}</tr>" for row in rows) + "</table>")
            elif kind < 0.95:
                out.append(f"<pre>{self.said(3, 20)}</pre>")
            else:
                out.append(self.around(r.choice(["advert", "share", "side", "form", "notice"])))
        return self.wrapped(r.choice(ARTICLES), "".join(out))

    def around(self, part: str) -> str:
        r = self.random
        item = lambda: r.choice(PHRASES[part]) if r.random() < 0.4 else self.words(1, 40 if part in ("comments", "notice", "advert", "side") else 6)
        linked = part in ("menu", "side", "share", "footer") and r.random() < 0.7
        items = [f'<a href="/x">{item()}</a>' if linked else item() for _ in range(r.randint(1, 8))]
        if part == "form":
            shape = r.choice(["<label>{}</label><input>", "<button>{}</button>", "<p>{}</p>", "<select><option>{}</option></select>"])
        else:
            shape = r.choice(["<p>{}</p>", "<div>{}</div>", "<li>{}</li>", "{} ", "<h3>{}</h3>" if part == "side" else "<p>{}</p>"])
        inner = "".join(shape.format(x) for x in items)
        opening = r.choice(AROUND[part])
        listed = "<li>" in shape and "<ul" not in opening and "<ol" not in opening
        return self.wrapped(opening, f"<ul>{inner}</ul>" if listed else inner)


@lru_cache(maxsize=1)
def trained_labeller(layouts: int = LAYOUTS) -> Labeller:
    """A labeller fitted to ``layouts`` made-up pages; the same one every time."""
    made = [Layout(seed) for seed in range(layouts)]
    pages = [blocks(page.html) for page in made]
    labels = [np.array([b[0] in page.main for b in found]) for page, found in zip(made, pages, strict=True)]
    return Labeller().learn(pages, labels)


def extract_main_text(pages: DataFrame, column: str = "html", labeller: Labeller | None = None) -> DataFrame:
    """``pages`` with ``main_text``: the blocks labelled as main text, one per line.

    A NULL page or one without main text has an empty one.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or trained_labeller())

    @F.pandas_udf(T.StringType())
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = [blocks(page) for page in batch]
            labels = shared.value.label(found)
            yield pd.Series(["\n".join(b[0] for b, main in zip(*x, strict=True) if main) for x in zip(found, labels, strict=True)])

    return pages.withColumn("main_text", main_text(column))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the ``pages`` table."""
    found = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
