"""Sharding, the Merkle manifest and collocations against plain readings of what they promise."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stockledger.llm import collocations, manifest, sharding
from stockledger.session import new_work_path


def test_shards_are_even_mixed_and_repeatable(spark):
    # One source holds most rows, one has a single row, one has no name.
    rows = spark.range(5000).select(
        F.col("id").alias("doc_id"),
        F.expr("CASE WHEN id % 3 > 0 THEN 'hot' WHEN id = 0 THEN 'rare' WHEN id % 2 = 0 THEN 'b' END").alias("source"),
        F.concat(F.lit("text "), "id").alias("text"))
    dealt = sharding.interleave(rows, shards=7).collect()
    sizes = Counter(r.shard for r in dealt)
    assert len(dealt) == 5000 and max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 7
    for shard, size in sizes.items():
        assert sorted(r.slot for r in dealt if r.shard == shard) == list(range(size))
    whole, part = Counter(r.source for r in dealt), Counter((r.shard, r.source) for r in dealt)
    assert all(abs(part[k, s] - whole[s] / 7) <= 2 for k in sizes for s in whole)
    place = {r.doc_id: (r.shard, r.slot) for r in dealt}
    again = sharding.interleave(rows.repartition(5), shards=7).collect()
    assert place == {r.doc_id: (r.shard, r.slot) for r in again}
    other = sharding.interleave(rows, shards=7, seed=1).collect()
    assert place != {r.doc_id: (r.shard, r.slot) for r in other}


def test_written_shards_hold_the_odd_rows(spark, odd_docs):
    path = new_work_path(spark, "shards")
    sharding.write_shards(odd_docs, path, shards=4)
    back = spark.read.parquet(path)
    assert sorted(map(str, back.select(*odd_docs.columns).collect())) == sorted(map(str, odd_docs.collect()))
    assert back.select("shard", "slot").distinct().count() == odd_docs.count()
    assert sharding.interleave(odd_docs.filter("false")).count() == 0
    with pytest.raises(ValueError):
        sharding.interleave(odd_docs.withColumn("Slot", F.lit(1)))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def walk_up(nodes: list[str], at: int) -> tuple[str, str]:
    """The root over ``nodes`` and the siblings of one of them, by hashing every level."""
    beside = ""
    while len(nodes) > 1:
        beside += nodes[at ^ 1] if at ^ 1 < len(nodes) else ""
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], at // 2
    return nodes[0], beside


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_manifest_equals_a_tree_with_all_levels(spark, levels):
    sizes = {None: 1, "a": 2, "b": 77, "z": 64, "é": 13}  # in UTF-8 order
    rows = [(i, part, sha(f"{part}{i}")) for part, size in sizes.items() for i in range(size)]
    leaves = spark.createDataFrame(rows, "id bigint, part_name string, node string")
    parts, proven = manifest.manifest(leaves.repartition(3), "part_name", ["id"], levels)
    subroots = {r.part: (r.subroot, r.root) for r in parts.collect()}
    tops = [walk_up([n for _, p, n in rows if p == part], 0)[0] for part in sizes]
    assert set(subroots) == set(sizes)
    found = {(r.part, r.id): r for r in proven.collect()}
    assert len(found) == len(rows)
    for at, part in enumerate(sizes):
        nodes = [n for _, p, n in rows if p == part]
        root, above = walk_up(tops, at)
        assert subroots[part] == (tops[at], root)
        for i in range(len(nodes)):
            got = found[part, i]
            assert manifest.siblings(got.proof) == walk_up(nodes, i)[1] + above
            assert manifest.fold(got.node, got.proof) == root
            assert manifest.fold(sha("tampered"), got.proof) != root


def test_manifest_of_odd_and_no_rows(odd_docs):
    leaves = odd_docs.select("doc_id", "lang", manifest.leaf_hash(F.col("doc_id"), F.col("text")).alias("node"))
    parts, proven = manifest.manifest(leaves, "lang", ["doc_id", "node"])
    root = parts.first().root
    assert parts.count() == 4 and proven.count() == odd_docs.count()
    assert all(manifest.fold(r.node, r.proof) == root for r in proven.collect())
    parts, proven = manifest.manifest(leaves.filter("false"), "lang", ["doc_id"])
    assert parts.count() == 0 and proven.count() == 0


def test_leaves_tell_fields_apart(spark):
    row = spark.range(1).select(
        manifest.leaf_hash(F.lit("a"), F.lit("é"), F.lit(None), F.lit(12)).alias("a"),
        manifest.leaf_hash(F.lit("aé"), F.lit(""), F.lit("-"), F.lit(12)).alias("b")).first()
    assert row.a == sha("1:a2:é-2:12") and row.b == sha("3:aé0:1:-2:12")


def plain_collocations(docs, least, top, covered):
    found, words = defaultdict(Counter), Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            line = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(line)
            for size in range(1, 5):
                found[lang or "und"].update(tuple(line[i:i + size]) for i in range(len(line) - size + 1))
    rows = []
    for lang, f in found.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        held = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= covered * f[p[i:j]]}
        best = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            best += [] if p in held else [(-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]])]
        rows += [(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(best)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("least,top,covered", [(2, 15, 80), (30, 2000, 80), (3, 2000, 100), (300, 2000, 80)])
def test_collocations_equal_counting_every_phrase(spark, odd_docs, least, top, covered):
    extra = spark.createDataFrame([("en", "New York, new york. NEW\tYORK;new york city new york times " * 40),
                                   ("und", "a a a a a a"), (None, "a a a a")], "lang string, text string")
    docs = odd_docs.select("lang", "text").union(extra)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least, top, covered).collect())
    assert got == plain_collocations([tuple(r) for r in docs.collect()], least, top, covered)


def test_collocations_of_nothing(odd_docs):
    assert collocations.collocations(odd_docs.filter("false")).count() == 0
    assert collocations.collocations(odd_docs.withColumn("text", F.lit(None).cast("string"))).count() == 0
