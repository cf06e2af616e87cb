"""Web pages as trees of blocks, read the forgiving way browsers do.

Only block elements become nodes. Text between two block boundaries is a node of its own, a
child of the element that holds it, so ``<div>a<p>b</p>c</div>`` has three texts. Inline
elements leave no trace but the share of a text that is linked.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Only quoted values of up to 4,096 characters may hold a <, so that broken tags cost no search to the end of the page.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)                                     # comment
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)                # a quote opens a value only after =
        (?P<attributes>(?:[^=<>]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|"[^"]{0,4096}+"|'[^']{0,4096}+')?+)*+)>
      | <[!?/][^<>]*+>""",
    re.S | re.X,
)

# Elements that begin a new block.
BLOCKS = frozenset(
    """address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre
    search section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is no text of the page: code, embedded documents and form controls.
OPAQUE = frozenset("button iframe noembed noframes noscript object script select style svg template textarea title".split())
# The rest of the page belongs to these if they are never closed.
CODE = frozenset(("script", "style"))
# What a start tag closes, and the elements that this never reaches beyond.
_CELLS, _TABLE = frozenset(("td", "th")), frozenset(("table",))
CLOSES = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "menu", "dir"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl",))),
    "td": (_CELLS, _TABLE | {"tr"}),
    "th": (_CELLS, _TABLE | {"tr"}),
    "tr": (frozenset(("tr",)), _TABLE),
}
_CLOSING = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I) for name in OPAQUE}


@dataclass
class PageTree:
    """Nodes in page order, parents before children; node 0 is the page itself."""

    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    tags: list[tuple[str, str]] = field(default_factory=lambda: [("", "")])  # name and attributes; name "#text" for texts
    texts: list[str] = field(default_factory=lambda: [""])
    linked: list[int] = field(default_factory=lambda: [0])  # characters inside links

    def add(self, parent: int, tag: tuple[str, str], text: str = "", linked: int = 0) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.texts.append(text)
        self.linked.append(linked)
        return len(self.parents) - 1


def read_page(html: str) -> PageTree:
    """The tree of a page. Character references are decoded and runs of white space become one space."""
    tree = PageTree()
    names, nodes = [""], [0]  # open elements
    pieces: list[str] = []
    linked = link_depth = 0
    never_closed: set[str] = set()

    def end_text() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                tree.add(nodes[-1], ("#text", ""), text, min(linked, len(text)))
            pieces.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal link_depth
        end_text()
        del names[at:], nodes[at:]
        if link_depth > len(names):
            link_depth = 0

    def add_text(raw: str) -> None:
        nonlocal linked
        text = unescape(raw) if "&" in raw else raw
        pieces.append(text)
        if link_depth:
            linked += len(text)

    def open_before(closed: frozenset[str], limit: frozenset[str]) -> int:
        for at in range(len(names) - 1, 0, -1):
            if names[at] in closed:
                return at
            if names[at] in limit:
                break
        return 0

    done = 0
    while tag := _TAG.search(html, done):
        if tag.start() > done:
            add_text(html[done : tag.start()])
        done = tag.end()
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if tag["end"]:
            if name == "a":
                link_depth = 0
            elif name in BLOCKS:
                end_text()
                if at := open_before(frozenset((name,)), frozenset()):
                    close(at)
        elif name in OPAQUE:
            if name not in never_closed:
                closing = _CLOSING[name].search(html, done)
                if closing:
                    done = closing.end()
                elif name in CODE:
                    done = len(html)
                else:
                    never_closed.add(name)
        elif name in BLOCKS:
            end_text()
            if names[-1] == "p":
                close(len(names) - 1)
            if name in CLOSES and (at := open_before(*CLOSES[name])):
                close(at)
            if name != "hr":
                nodes.append(tree.add(nodes[-1], (name, tag["attributes"])))
                names.append(name)
        elif name == "a":
            link_depth = len(names)
        elif name == "br":
            pieces.append(" ")
    if done < len(html):
        add_text(html[done:])
    end_text()
    return tree
