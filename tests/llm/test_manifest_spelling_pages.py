"""Merkle proofs, spelling variants and main texts on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from fieldforce.llm import merkle
from fieldforce.llm.main_text import extract_main_text, train
from fieldforce.llm.page_layouts import labelled_pages
from fieldforce.llm.page_tree import read_page
from fieldforce.llm.spelling import spelling_variants


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_every_row_is_proved_and_a_changed_one_is_not(spark):
    rows = [(i, lang, f"text {i}") for lang, ids in {"en": range(11), None: range(20, 23), "de": [30]}.items() for i in ids]
    rows.append((5, "en", "text 5"))  # a repeated row
    docs = spark.createDataFrame(rows, "slot int, part string, text string").repartition(3)
    leaves = docs.withColumn("leaf", merkle.row_digest("slot", "text"))
    proved = merkle.merkle_manifest(leaves, part="part", order="slot", digest="leaf").select(
        "row.*",
        merkle.hex_text(F.col("root")).alias("root"),
        merkle.hex_text(merkle.fold_proof(F.col("row.leaf"), F.col("proof"), F.col("sides"))).alias("same"),
        merkle.hex_text(merkle.fold_proof(merkle.row_digest(F.lit("other")), F.col("proof"), F.col("sides"))).alias("changed"),
    )
    got = proved.collect()

    def part(lang):
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: r[0])
        return _root([_sha("".join(f"{len(v.encode())}:{v}" for v in (str(i), text))) for i, _, text in own])

    root = _root([part(None), part("de"), part("en")])
    assert len(got) == len(rows)
    assert all(r.root == r.same == root != r.changed for r in got)
    assert merkle.merkle_manifest(leaves.limit(0), "part", "slot", "leaf").count() == 0


def test_null_and_empty_values_have_different_digests(spark):
    pair = spark.sql("SELECT CAST(NULL AS STRING) AS a, '' AS b").select(merkle.row_digest("a"), merkle.row_digest("b")).first()
    assert pair[0] != pair[1]


def _one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_all_pairs(spark):
    words = {"letter": 40, "leter": 5, "lettter": 5, "better": 40, "bitter": 90, "biter": 3, "aaaa": 9, "aaaaa": 4, "é": 7, "x" * 3000: 8,
             "x" * 2999: 2, "alone": 6}
    counts = spark.createDataFrame([*words.items(), (None, 3)], "word string, n long")
    got = {r.word: tuple(r)[1:] for r in spelling_variants(counts).collect()}
    forms, near = {}, {}
    for w, n in words.items():
        near[w] = sorted((x for x in words if _one_letter_apart(w, x)), key=lambda x: (-words[x], x))
        forms[w] = near[w][0] if near[w] and words[near[w][0]] >= 2 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert got.pop(w) == (forms[w], root, n, len(near[w]), words.get(forms[w]))
    assert not got
    assert spelling_variants(counts.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    return train(labelled_pages())


def test_main_text_of_pages_not_trained_on(model):
    right = 0
    for page in labelled_pages(100, seed=99):
        marked = page[page.index('data-main="1"') :]
        heading = re.search(r"<h1>(.*?)</h1>", marked)[1]
        text = model.main_texts([re.sub(r' data-main="."', "", page)])[0]
        right += text.split("\n")[0] == heading
    assert right >= 95


def test_odd_pages(spark, model):
    page = """<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One&nbsp;
      <b>two</b><br>three.<p>Four.<script>var t="</p>";</script><!-- no --></article><footer>Small print.</footer>"""
    rows = [(1, "u", page, 0), (1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<nav><a href='/'>Home</a></nav>", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages, model).collect())
    text = "A & B\nOne two three.\nFour."
    assert got == [(1, text), (1, text), (2, ""), (3, ""), (4, "")]
    assert extract_main_text(pages.limit(0), model).count() == 0


def test_broken_markup_is_read_once():
    """No broken tag may start a search to the end of the page."""
    for broken in ('<a href="', "<!-", "<p><", '<a b="<'):
        read_page(broken * 20_000)
