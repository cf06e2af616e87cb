"""Labelled example pages to train the main-text model on, composed from common layouts.

An element marked ``data-main="1"`` holds main text and one marked ``data-main="0"`` does not;
what has no mark is as its parent. Pages labelled by hand use the same marks.
"""

from __future__ import annotations

import random

# Start tags that hold the main text of a page.
MAIN = (
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry-content"',
    'section class="article-text"', 'div class="story"', 'td class="content"', 'div role="main"', "div",
)
# Start tags of what surrounds it or is put between its paragraphs.
OTHER = (
    "nav", 'div class="menu"', 'ul class="navigation"', 'div id="navbar"', "header", 'div id="header"', 'div class="masthead"',
    "footer", 'div id="footer"', 'div class="copyright"', "aside", 'div class="sidebar"', 'div id="widget"',
    'div class="cookie-notice"', 'div class="notice"', 'div class="alert"', 'div role="dialog"', 'div class="consent banner"',
    'div class="ad"', 'div class="ads advert"', 'div class="advertisement"', 'div class="sponsored promo"', "form",
    'div class="newsletter subscribe"', 'div class="search"', 'div id="login"', 'section class="comments"', 'div id="comments"',
    'ol class="comment-list"', 'article class="comment"', 'div class="replies"', 'div class="breadcrumb"', 'div class="share social"',
    'div class="related"', 'div class="pagination"',
)


def _prose(rng: random.Random, most: int) -> str:
    words = ["".join(rng.choices("aeiounrstldhm", k=rng.randint(2, 9))) for _ in range(rng.randint(1, most))]
    return " ".join(words).capitalize() + rng.choice((".", ".", ".", "", "?", "!"))


def _other(rng: random.Random) -> str:
    tag = rng.choice(OTHER)
    if rng.random() < 0.4:
        inside = "<ul>" + "".join(f'<li><a href="/">{_prose(rng, 2)}</a></li>' for _ in range(rng.randint(1, 8))) + "</ul>"
    else:
        inside = "".join(f"<p>{_prose(rng, 25)}</p>" if rng.random() < 0.5 else _prose(rng, 25) for _ in range(rng.randint(1, 3)))
    return f'<{tag} data-main="0">{inside}</{tag.split()[0]}>'


def labelled_pages(n: int = 400, seed: int = 7) -> list[str]:
    """``n`` example pages; the same ones for the same ``seed``."""
    rng, pages = random.Random(seed), []
    for _ in range(n):
        tag = rng.choice(MAIN)
        blocks = [f"<h1>{_prose(rng, 12)}</h1>"]
        for _ in range(rng.randint(0, 12)):
            kind = rng.choice(("p", "p", "p", "p", "h2", "blockquote", "pre", "ul"))
            text = _prose(rng, rng.choice((2, 30, 120)))
            blocks.append(f"<ul><li>{text}</li></ul>" if kind == "ul" else f"<{kind}>{text}</{kind}>")
            if rng.random() < 0.08:
                blocks.append(_other(rng))
        before, after = ("".join(_other(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
        pages.append(f'<html><body>{before}<{tag} data-main="1">{"".join(blocks)}</{tag.split()[0]}>{after}</body></html>')
    return pages
