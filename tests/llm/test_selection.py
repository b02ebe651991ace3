"""Resampling, source mixtures and the Merkle manifest against plain Python."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from streetcourt.llm import importance, merkle, mixture, ordering

SOURCES = ["books", "Web", "éditions", None, "code"]


@pytest.fixture(scope="module")
def sourced(documents):
    """The documents dealt to sources of very different sizes."""
    number = F.when(F.col("doc_id") < 40, 0).when(F.col("doc_id") == 40, 1).otherwise(F.col("doc_id") % 5)
    names = F.array(*[F.lit(s) for s in SOURCES])
    return documents.withColumn("source", names[number]).withColumn("lang", F.when(F.col("doc_id") % 3 > 0, names[number]))


def test_rows_are_numbered_in_order(spark):
    rows = spark.range(500).select((F.col("id") * 37 % 500).alias("n"), (F.col("id") % 2).alias("first")).repartition(7)
    placed = ordering.numbered(rows, F.desc("n")).collect()
    assert {r["n"]: r["place"] for r in placed} == {n: 499 - n for n in range(500)}
    assert ordering.numbered(rows.limit(0), "n").count() == 0


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_drawn_documents_match_a_full_sort(spark, documents, monkeypatch):
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    target = documents.where("doc_id % 7 = 0").select("text")
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    buckets = {i: [crc32(w.encode()) % 100 for w in _words(t)] for i, t in texts.items()}
    here, there = Counter(), Counter()
    for i, found in buckets.items():
        here.update(found)
        there.update(found if i % 7 == 0 else [])
    all_here, all_there = sum(here.values()) + 100, sum(there.values()) + 100
    gains = [math.floor(1000 * math.log((there[b] + 1) * all_here / ((here[b] + 1) * all_there))) for b in range(100)]
    expected = {}
    for i, found in buckets.items():
        luck = (int(sha256(f"5:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(gains[b] for b in found)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(luck))), None]
    able = sorted((i for i in expected if expected[i][0] >= 30), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: len(able) * 40 // 100], 1):
        expected[i][3] = rank
    drawn = importance.resample(documents, target, percent=40, least_words=30, buckets=100, seed=5).collect()
    assert {r["doc_id"]: list(r)[1:] for r in drawn} == expected


def test_brackets_hold_the_wanted_score(spark):
    tied = spark.range(3000).select(F.when(F.col("id") < 1500, 7).otherwise(F.col("id")).cast("long").alias("score"))
    scores = sorted((r["score"] for r in tied.collect()), reverse=True)
    for wanted in (1, 2, 299, 1500, 1501, 3000):
        low, high, above = importance.bracket(tied, wanted, 3000)
        assert low <= scores[wanted - 1] <= high and above == sum(s > high for s in scores)


def test_mixtures_come_near_their_targets(sourced):
    rows = mixture.mix(sourced, weights=(5, 2, 1), most_repeats=3, block_words=4).collect()
    source_of = {r["doc_id"]: r["source"] for r in sourced.collect()}
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        source = source_of[r["doc_id"]]
        sizes[source] += r["size"]
        taken[source] += r["taken"]
        targets[source] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
        assert r["taken"] == r["copies"] * r["size"] + sum(s["last"] - s["first"] for s in r["spans"])
    weights = dict(zip(["Web", "books", "code", "éditions", None], (5, 2, 1, 5, 2), strict=True))
    full = {s for s in sizes if targets[s] == 3 * sizes[s]}
    level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weights[s] for s in weights if s not in full)
    assert full and len(full) < len(sizes)
    for source, size in sizes.items():
        assert targets[source] == pytest.approx(min(3 * size, level * weights[source]))
        assert abs(taken[source] - targets[source]) <= 8
    assert {tuple(r)[:5] for r in rows} == {tuple(r)[:5] for r in mixture.mix(sourced.repartition(5), block_words=4).collect()}


def test_taken_texts_have_the_words_taken(sourced):
    mixed = mixture.mix(sourced, block_words=4)
    found = Counter()
    for r in mixture.taken_texts(sourced, mixed).collect():
        found[r["doc_id"]] += len(re.findall(mixture.WORD, r["text"]))
    assert found == {r["doc_id"]: r["taken"] for r in mixed.collect() if r["taken"]}


def test_seats_go_to_the_highest_quotients(spark):
    weights = [53.0, 24.0, 23.0, 0.4, 0.4, 0.0, 7.5]
    parts = spark.createDataFrame([(0, i, w) for i, w in enumerate(weights)], "number long, shard long, weight double")
    for seats in (0, 1, 7, 108, 1000):
        expected = [0] * len(weights)
        for _ in range(seats):
            expected[max(range(len(weights)), key=lambda i: (weights[i] / (2 * expected[i] + 1), -i))] += 1
        found = {r["shard"]: r["quota"] for r in mixture.apportion(parts, seats).collect()}
        assert [found[i] for i in range(len(weights))] == expected


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _root(digests, arity):
    while len(digests) > 1:
        digests = [_hash(*digests[i : i + arity]) for i in range(0, len(digests), arity)]
    return digests[0]


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 10), (3, 2)])
def test_manifests_match_whole_trees(sourced, arity, levels):
    noted = F.when(F.col("doc_id") % 4 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    rows = {r["doc_id"]: r for r in merkle.manifest(sourced, {"n_chars": noted}, arity=arity, levels=levels).collect()}
    leaves, changed, groups = {}, {}, defaultdict(list)
    for r in sorted(sourced.collect(), key=lambda r: r["doc_id"]):
        for found, more in ((leaves, 0), (changed, r["doc_id"] % 4 == 0)):
            values = [r["doc_id"], r["source"], r["lang"], r["n_chars"] + more, r["text"]]
            found[r["doc_id"]] = _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
        groups[r["lang"]].append(r["doc_id"])

    def roots(leaves):
        tops = {g: _root([leaves[i] for i in groups[g]], arity) for g in groups}
        return tops, _root([tops[g] for g in sorted(tops, key=lambda g: (g is not None, (g or "").encode()))], arity)

    subroots, root = roots(leaves)
    assert len(rows) == len(leaves)
    for group, members in groups.items():
        for i in members:
            r = rows[i]
            assert (r["leaf"], r["subroot"], r["root"]) == (leaves[i], subroots[group], root)
            assert r["folded_root"] == roots({**leaves, i: changed[i]})[1]
            assert r["verified"] == (i % 4 > 0)
            if len(members) > 1 and arity == 2 and members.index(i) % 2:
                assert r["proof"].startswith(leaves[members[members.index(i) - 1]])


def test_odd_rows(odd_documents):
    rows = odd_documents.count()
    drawn = importance.resample(odd_documents, odd_documents, percent=50, least_words=3).collect()
    assert len(drawn) == rows
    able = sum(r["n_features"] >= 3 for r in drawn)
    assert sorted(r["rank"] for r in drawn if r["rank"]) == list(range(1, able // 2 + 1))
    assert all(r["score"] is not None for r in drawn)
    mixed = mixture.mix(odd_documents).collect()
    assert len(mixed) == rows and all(r["taken"] <= 3 * r["size"] for r in mixed)
    noted = merkle.manifest(odd_documents).collect()
    assert len(noted) == rows and all(r["verified"] for r in noted)
    assert len({r["root"] for r in noted}) == 1 and len({r["subroot"] for r in noted}) == 2


def test_empty_tables(documents):
    none = documents.limit(0)
    for operator in (mixture.mix, merkle.manifest, lambda docs: importance.resample(docs, none)):
        assert operator(none).count() == 0
    drawn = importance.resample(documents, none)
    assert drawn.where("rank > 0").count() == drawn.where("n_features >= 20").count() // 10
