"""The corpus operators against plain versions and the tokenizer libraries, on small made-up rows."""

from __future__ import annotations

import base64
import os
import random
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldforce.llm import (
    byte_bpe,
    exact_dedup,
    host_quality,
    line_dedup,
    mixing,
    near_dedup,
    rans,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from fieldforce.llm.byte_pairs import BytePairs
from fieldforce.llm.components import connected_components
from fieldforce.llm.shipped import vocabulary_file
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_rows() -> list[tuple]:
    """Invented texts: copies, near copies, shared lines, odd white space, blanks and a very long one."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstué", k=rng.randint(2, 9))) for _ in range(900)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base = [text(60) for _ in range(12)]
    texts = [None, "", " \n\t ", "one", "Two words", "it's  <|endoftext|> we'll go ... 12345", "é" * 40, text(30_000)]
    texts += base + base[:5] + [b.replace(" ", "\n ", 3).upper() for b in base[:4]]
    for b in base[:8]:  # one or more words changed
        for k in (1, 2, 4, 9):
            own = b.split()
            for i in rng.sample(range(60), k):
                own[i] = "changed"
            texts.append(" ".join(own))
    texts += [f"{text(8)}\n Same Footer \n{text(5)}\nSAME footer" for _ in range(11)]
    texts += ["again and again and again and " * 20, "buy $$$ now ### " * 8]
    return [(i * 3, t, "en", (None, "a", "b", "c")[i % 4], len(t or "")) for i, t in enumerate(texts)]


ROWS = made_up_rows()
PAIRS = [(r[0], r[1]) for r in ROWS]
ODD = [(None, "no id", "en", None, 5), (None, None, None, None, None), (3, "", "en", "a", 0), (3, "", "en", "a", 0), (3, "other", "en", "a", 5)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, docs):
    """Tables that every operator must take: none, repeated and null rows, and clashing extra columns."""
    odd = spark.createDataFrame(ROWS[:20] + ODD, SCHEMA)
    clash = odd.withColumns({c: F.lit("x") for c in ("kept", "size", "digest", "class", "row", "ids", "n_words", "key", "shard")})
    return [(docs.limit(0), 0), (odd, 25), (clash, 25)]


def test_exact_duplicates(spark, docs):
    index = exact_dedup.new_index(spark, docs, buckets=4)
    first = docs.where("doc_id >= 60")
    second = docs.where("doc_id < 60")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in exact_dedup.exact_duplicates(first, index).collect()}
    assert got == plain.exact([p for p in PAIRS if p[0] >= 60])
    known = {r[3] for r in got.values()}
    later = exact_dedup.exact_duplicates(second, index).collect()
    assert all(r.kept == (r.digest.hex() not in known and r.doc_id == r.keep_id) for r in later)
    again = {r.doc_id: r.kept for r in exact_dedup.exact_duplicates(first, index).collect()}
    assert again == {d: r[2] for d, r in got.items()}


def test_near_duplicates(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == plain.near(PAIRS)


def test_blocks_of_a_large_bucket_lose_no_link(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_CLASSES", 2)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == plain.near(PAIRS)


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(7)
    for _ in range(60):
        base = [rng.choice(400, 40, replace=False) for _ in range(4)]
        sets = [np.unique(np.where(rng.random(40) < 0.1, rng.integers(0, 400, 40), base[i % 4])).astype(np.uint64) for i in range(25)]
        part = list(range(25))
        for i in range(25):
            for j in range(i):
                common = len(np.intersect1d(sets[i], sets[j]))
                if 4 * common >= 3 * (len(sets[i]) + len(sets[j]) - common):
                    part = [part[i] if x == part[j] else x for x in part]
        found = list(range(25))
        links = near_dedup.spanning_links(sets, 75)
        for i, j in links:
            found = [found[i] if x == found[j] else x for x in found]
        groups = lambda p: {frozenset(k for k in range(25) if p[k] == x) for x in p}
        assert groups(found) == groups(part) and len(links) == 25 - len(set(part))


def test_near_copies_take_time_in_line_with_their_number():
    """6,000 sets that differ in one value: 18 million pairs, but one round of comparisons joins them."""
    sets = [np.append(np.arange(2_000), 5_000 + i).astype(np.uint64) for i in range(6_000)]
    started = time.monotonic()
    assert len(near_dedup.spanning_links(sets, 75)) == 5_999
    assert time.monotonic() - started < 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert dict(connected_components(links).collect()) == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_common_lines(docs):
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in line_dedup.drop_common_lines(docs).collect()}
    assert got == plain.lines(PAIRS)


def test_quality_measures_and_hosts(spark, docs):
    got = host_quality.judge_documents(docs).collect()
    assert {r.row.doc_id: tuple(r[m] for m in host_quality.MEASURES) for r in got} == {d: plain.measures(t) for d, t in PAIRS}
    good = "every word of this line differs from the others here"
    rows = [(i, "spam", "bad" if i < 90 else "good") for i in range(91)] + [(100 + i, good, "good") for i in range(200)]
    rows += [(400, good, "bad"), (401, "spam", "small"), (402, good, "small")]
    kept = {r.row.doc_id for r in host_quality.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("kept").collect()}
    assert kept == {*range(100, 300), 402}


def test_shards(docs):
    got = sharding.shard_documents(docs, [1.0] * 4).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.doc_id: (r["size"], r.text_crc32) for r in got} == {d: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in PAIRS}


def test_shards_follow_weights(spark):
    ids = spark.range(20_000)
    counts = Counter(r[0] for r in ids.select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0])).collect())
    assert 0.73 < counts[1] / 20_000 < 0.77


def test_source_mix(docs):
    documents, mix = mixing.mix_sources(docs, mixing.MixPlan(block_words=50))
    taken = mixing.words_taken(documents, mix).collect()
    words, of_source = Counter(), {r[0]: r[3] for r in ROWS}
    for r in ROWS:
        words[r[3]] += len(plain.WORD.findall(r[1] or ""))
    want, got = plain.targets(words), Counter()
    for r in taken:
        assert r.taken <= 3 * r["size"] and r.target == pytest.approx(want[of_source[r.doc_id]])
        got[of_source[r.doc_id]] += r.taken
    assert all(abs(got[s] - t) <= 0.5 for s, t in want.items())
    again = mixing.words_taken(*mixing.mix_sources(docs.repartition(5), mixing.MixPlan(block_words=50))).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in taken}


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    rows = [(i, f"word{i} " * 50, "abc"[i % 3]) for i in range(1_600)]
    plan = mixing.MixPlan(block_words=50)
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.repeat_documents(table, plan).collect()
    assert len(mixed) == 1_600
    for at in range(0, 1_600, 100):
        counts = Counter(r.source for r in mixed[at : at + 100])
        assert all(abs(counts[source] - 100 * weight / 8) <= 5 for source, weight in zip("abc", plan.weights, strict=True))
    taken = mixing.words_taken(*mixing.mix_sources(table, plan)).where("taken > 0").collect()
    assert taken and all(0 <= r.first_slot <= r.last_slot for r in taken)


def test_token_counts(docs):
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for r in token_counts.count_tokens(docs, path, 20).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = r.text or ""
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), count(text), count(text) > 20)
        assert count(text[: r.fitting_chars]) <= 20


def test_a_budget_uses_the_counts_of_known_pieces():
    with open(vocabulary_file("byte_bpe_50k.json"), "rb") as file:
        counter = token_counts.PrefixCounter(BytePairs.from_merges(file.read()))
    worked_out = []
    plain_counts = counter.prefix_counts
    counter.prefix_counts = lambda piece: worked_out.append(piece) or plain_counts(piece)
    text = "one two " * 500
    assert text[: counter.fitting_chars(text, 301)].split() == ["one", "two"] * 150 + ["one"]
    assert len(worked_out) <= 4  # "one", " one", " two" and the piece that goes beyond the budget


def test_byte_bpe(docs):
    import tiktoken

    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe_pattern(), mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_documents(byte_bpe.encode_documents(docs, path), path).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def byte_bpe_pattern() -> str:
    from fieldforce.llm.byte_pairs import PIECES

    return PIECES.pattern


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    library, start = Tokenizer.from_file(path), 0
    token_files.write_token_files(docs, path, 2, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect()
    assert len(got) == len(PAIRS)
    for r, (doc_id, text) in zip(got, PAIRS, strict=True):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (doc_id, start, want)
        start += len(want)


def test_rans_round_trip_parts_and_damage():
    rng = np.random.default_rng(3)
    for n in (0, 1, 255, 257, 200_000):
        ids = np.minimum(rng.zipf(1.3, n), 5_000).astype(np.uint32)
        table = rans.Frequencies.of(np.bincount(ids, minlength=5_001))
        block = rans.encode(ids, table)
        assert (rans.decode(block, table) == ids).all()
    assert (rans.decode(block, table, part=0) == ids[: len(rans.decode(block, table, part=0))]).all()
    with pytest.raises(ValueError, match="damaged"):
        rans.decode(block[:-40] + bytes(4) + block[-36:], table)


def test_long_texts_take_time_in_line_with_their_length(spark):
    """A document of 100,000 common lines, and a word of 200,000 letters."""
    lines = "\n".join(str(i) for i in range(100_000))
    table = spark.createDataFrame([(i, lines + f"\nown {i}") for i in range(3)], "doc_id int, text string")
    started = time.monotonic()
    got = line_dedup.drop_common_lines(table, min_documents=3).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == [
        (i, 100_001, 100_000, f"own {i}") for i in range(3)
    ]
    encoder = byte_bpe.Encoder(BytePairs([bytes([b]) for b in range(256)] + [b"ab", b"abab"]))
    assert encoder.encode_piece(b"ab" * 100_000) == [257] * 50_000
    assert time.monotonic() - started < 40  # minutes, if every line or token led to a search of the whole text


def test_columns_of_the_same_name_as_working_ones_stay(spark):
    schema = "doc_id int, text string, source string, _digest string, _Text_Key string, _begin string"
    table = spark.createDataFrame([(1, "a b c", "s", "x", "y", "z"), (2, "a b c", "s", "x", "y", "z")], schema)
    for kept in (
        exact_dedup.drop_exact_duplicates(table, exact_dedup.new_index(spark, table, buckets=2)),
        near_dedup.drop_near_duplicates(table),
        mixing.repeat_documents(table),
    ):
        assert kept.columns == table.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {("x", "y", "z")}


def test_toxicity_on_held_out_labels(spark):
    """Also recall: as few texts are toxic, a model that finds none is right most of the time."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.train_on_labels(docs, labels, F.col("doc_id") % 4 != 0)
    held = toxicity.score_documents(docs, model).join(labels, "doc_id").where("doc_id % 4 = 0").collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.95
    assert np.mean([r.score >= 0.5 for r in held if r.toxic]) > 0.75
    assert 0 <= toxicity.ToxicityModel.train([], []).scores(["", "any"]).max() <= 1


def test_toxic_wording_that_ordinary_texts_quote_or_share():
    """Made-up texts: one ordinary text in fifty quotes the insults, and one insult is made of common words."""
    rng = random.Random(8)
    common = ["".join(rng.choices("aeilnorst", k=rng.randint(2, 8))) for _ in range(300)] + ["waste", "of", "space"]

    def text(*insults: str) -> str:
        words = rng.choices(common, k=60)
        for insult in insults:
            words.insert(rng.randrange(60), insult)
        return " ".join(words)

    insults, phrase = ["blockhead", "nitwit"], "waste of space"
    toxic, ordinary = [text(*insults, *[phrase] * (i % 4 < 2)) for i in range(400)], [text() for _ in range(400)]
    ordinary[::50] = [text(*insults) for _ in ordinary[::50]]
    model = toxicity.ToxicityModel.train(toxic, ordinary)
    assert all(part in model.toxic for part in (b" blockhead", b" nitwit", b" waste of"))
    scores = model.scores([text(*insults) for _ in range(100)] + [text() for _ in range(100)])
    assert np.mean(scores[:100] >= 0.5) > 0.9 and np.mean(scores[100:] < 0.5) > 0.9


def test_every_operator_takes_odd_tables(spark, tables, tmp_path):
    counts = vocabulary_file("byte_bpe_50k.json")
    ranks, words = vocabulary_file("byte_bpe_multi_50k.tiktoken"), vocabulary_file("word_bpe_49k.json")
    model = toxicity.ToxicityModel.train(["rude"], ["kind"])
    for i, (table, n) in enumerate(tables):
        index = exact_dedup.new_index(spark, table, buckets=2)
        token_files.write_token_files(table, words, 2, str(tmp_path / str(i)))
        results = [
            exact_dedup.exact_duplicates(table, index),
            near_dedup.near_duplicates(table),
            line_dedup.drop_common_lines(table),
            token_counts.count_tokens(table, counts),
            token_files.read_token_files(spark, str(tmp_path / str(i))),
            toxicity.score_documents(table, model),
            byte_bpe.encode_documents(table, ranks),
            sharding.shard_documents(table, [1.0, 1.0]),
            mixing.words_taken(*mixing.mix_sources(table)),
            host_quality.judge_documents(table),
        ]
        assert [r.count() for r in results] == [n] * 10
        for kept in (
            host_quality.drop_low_quality(table),
            exact_dedup.drop_exact_duplicates(table, exact_dedup.new_index(spark, table, buckets=2)),
            near_dedup.drop_near_duplicates(table),
            mixing.repeat_documents(table),
        ):
            assert kept.columns == table.columns
            kept.count()
        once = exact_dedup.drop_exact_duplicates(table, exact_dedup.new_index(spark, table, buckets=2))
        assert once.count() == table.select(F.coalesce("text", F.lit(""))).distinct().count()
