"""Every corpus query and the pipeline over a folder of small made-up tables, against plain versions."""

from __future__ import annotations

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from fieldforce.llm import queries
from fieldforce.llm.shipped import vocabulary_file
from tests.llm import plain
from tests.llm.test_operators import PAIRS, ROWS, SCHEMA

SOURCE = {r[0]: r[3] for r in ROWS}
SIZE = {d: len(plain.WORD.findall(t or "")) for d, t in PAIRS}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(d, 1, int(i % 3 == 0)) for i, (d, _) in enumerate(PAIRS)]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    return str(path)


def by_id(df) -> dict:
    rows = df.collect()
    assert len(rows) == len(PAIRS) == len({r.doc_id for r in rows})
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_exact_near_and_common_lines(spark, folder):
    assert by_id(queries.exact_duplicates(spark, folder)) == plain.exact(PAIRS)
    assert by_id(queries.near_duplicates(spark, folder)) == plain.near(PAIRS)
    want = {d: (n, dropped, plain.sha(text)) for d, (n, dropped, text) in plain.lines(PAIRS).items()}
    assert by_id(queries.common_lines(spark, folder)) == want


def test_tokens(spark, folder):
    library = Tokenizer.from_file(vocabulary_file("byte_bpe_50k.json"))
    counts = {d: len(library.encode(t or "", add_special_tokens=False).ids) for d, t in PAIRS}
    want = {d: (len((t or "").encode()), counts[d], counts[d] > 512) for d, t in PAIRS}
    assert by_id(queries.token_totals(spark, folder)) == want

    library, start, want = Tokenizer.from_file(vocabulary_file("word_bpe_49k.json")), 0, {}
    for d, t in PAIRS:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        want[d] = (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)
    assert by_id(queries.token_archive(spark, folder)) == want

    decoded = {d: row[2] for d, row in by_id(queries.encoded_and_decoded(spark, folder)).items()}
    assert decoded == {d: plain.sha(t or "") for d, t in PAIRS}


def test_toxicity_holds_out_a_fifth_of_the_ids(spark, folder):
    for d, (held_out, score, predicted) in by_id(queries.toxicity_scores(spark, folder)).items():
        assert held_out == (zlib.crc32(str(d).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def plain_shard(doc_id: int, shards: int) -> int:
    """The shard with the least exponential waiting time, hashed from shard and key."""
    key = xxhash.xxh64(struct.pack("<q", doc_id), seed=42).digest()[::-1]
    waits = []
    for shard in range(shards):
        seed = xxhash.xxh64(struct.pack("<i", shard), seed=42).intdigest()
        waits.append((-math.log(((xxhash.xxh64(key, seed=seed).intdigest() >> 11) + 0.5) / 2**53), shard))
    return min(waits)[1]


def test_shards_and_slots(spark, folder):
    want, filled = {}, Counter()
    for d, t in PAIRS:  # ascending ids
        text, shard = (t or "").encode(), plain_shard(d, 16)
        want[d] = (len(text) + 1, zlib.crc32(text), "key", shard, filled[shard], plain_shard(d, 17))
        filled[shard] += 1
    assert by_id(queries.shards(spark, folder)) == want


def test_source_mix(spark, folder):
    sizes, taken = Counter(), Counter()
    for d, n in SIZE.items():
        sizes[SOURCE[d]] += n
    targets = plain.targets(sizes)
    for d, (size, source_size, target, n, first, last) in by_id(queries.source_mix(spark, folder)).items():
        assert (size, source_size, target) == (SIZE[d], sizes[SOURCE[d]], pytest.approx(targets[SOURCE[d]]))
        assert n <= 3 * size and (first is None) == (last is None) == (n == 0)
        taken[SOURCE[d]] += n
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())


def plain_host_rates(failed: dict) -> dict:
    """Failure rate of each source, drawn to the common one by a beta prior fitted to the spread of all rates."""
    hosts = defaultdict(list)
    for d, f in failed.items():
        hosts[SOURCE[d]].append(f)
    n = len(failed)
    mean = sum(failed.values()) / n
    by_chance = mean * (1 - mean)
    squares = sum(len(h) * (sum(h) / len(h) - mean) ** 2 for h in hosts.values())
    variance = (squares - (len(hosts) - 1) * by_chance) / (n - sum(len(h) ** 2 for h in hosts.values()) / n - len(hosts) + 1)
    if variance <= 0:
        return dict.fromkeys(hosts, mean)
    weight = max(by_chance / variance - 1, 0)
    return {s: (sum(h) + weight * mean) / (len(h) + weight) for s, h in hosts.items()}


def test_quality_rules(spark, folder):
    measured = {d: plain.measures(t) for d, t in PAIRS}
    failed = {d: m[0] < 10 or 100 * m[4] > 20 * m[0] for d, m in measured.items()}
    rates = plain_host_rates(failed)
    want = {d: (*m, failed[d], not failed[d] and rates[SOURCE[d]] <= 0.5) for d, m in measured.items()}
    assert by_id(queries.quality_rules(spark, folder)) == want


def test_pipeline_keeps_one_clean_document_of_each_group(spark, tmp_path):
    """Made-up texts of one source, so that the mix takes every document once."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilmnorstué", k=6)) for _ in range(2_000)]
    clean = [" ".join(rng.sample(words, 80)) for _ in range(30)]
    copies = [t.replace(" ", "\n ", 2) for t in clean[:5]]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in clean[5:12]]
    texts = [*clean, *copies, *near, "too short", None, "again and again and " * 10]
    rows = [(100 + i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [f.split()[0] for f in SCHEMA.split(", ")]
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(100 + i, t) for i, t in enumerate(clean)]
