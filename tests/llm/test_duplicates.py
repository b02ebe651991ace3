"""Exact copies, near-duplicates, repeated line chunks and repeated passages against brute force."""

import hashlib
import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from streetcourt.llm import components, exact_dedup, line_dedup, repeated_passages, simhash


def test_copies_match_a_plain_grouping(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    groups = {}
    for doc_id, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append(doc_id)
    marked = {r["doc_id"]: r for r in exact_dedup.mark_copies(documents).collect()}
    assert len(marked) == len(texts)
    for squeezed, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i]), i))
        for member in members:
            row = marked[member]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(members), member == keep)
            assert row["text_sha256"] == hashlib.sha256(squeezed.encode()).hexdigest()
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in marked.items() if r["kept"]}


def test_texts_that_only_share_a_hash_stay_apart(spark, documents, monkeypatch):
    """Texts of even length all get the same hash here, so only their bytes tell them apart."""
    expected = [sorted(map(tuple, operator(documents).collect())) for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies)]
    real = exact_dedup._hashed
    colliding = F.when(F.length("squeezed") % 2 == 0, F.lit("same")).otherwise(F.col("md5"))
    monkeypatch.setattr(exact_dedup, "_hashed", lambda *args: real(*args).withColumn("md5", colliding))
    found = [sorted(map(tuple, operator(documents).collect())) for operator in (exact_dedup.mark_copies, exact_dedup.drop_copies)]
    assert found == expected


def test_fingerprints_are_majorities_of_shingle_hashes():
    from xxhash import xxh64_intdigest

    text = "One two\tthree FOUR five"
    words = "one two three four five".split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(3)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > 3)
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint("one TWO") == xxh64_intdigest("one two", seed=42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_every_close_pair_is_found(spark):
    dice = random.Random(4)
    centers = [dice.getrandbits(64) for _ in range(25)]
    prints = {c ^ sum(1 << b for b in dice.sample(range(64), k)) for c in centers for k in (0, 1, 2, 3, 4) for _ in range(3)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    partitions = simhash.allocate(simhash.bit_counts(table), len(signed), 2)
    found = {(r["a"], r["b"]) for r in simhash.close_pairs(table, partitions, 2).collect()}
    mask = (1 << 64) - 1
    expected = {tuple(sorted(p)) for p in combinations(signed, 2) if ((p[0] ^ p[1]) & mask).bit_count() <= 2}
    assert found == expected and expected


def test_thresholds_add_up_as_the_pigeonhole_principle_asks(spark):
    table = spark.range(1, 3000).select(F.xxhash64("id").alias("fingerprint"))
    together = simhash.bit_counts(table)
    for rows in (100, 10**6, 10**10):
        partitions = simhash.allocate(together * rows / 2999, rows, 2)
        assert partitions and all(t >= 0 for _, t in partitions)
        assert len({b for bits, _ in partitions for b in bits}) == sum(len(bits) for bits, _ in partitions)


def test_components_reach_the_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (50, 60), (60, 61), (70, 71), (71, 70)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50, 60: 50, 61: 50, 70: 70, 71: 70}


def test_one_of_each_near_duplicate_stays(spark, documents):
    marked = simhash.near_duplicates(documents).collect()
    kept = simhash.keep_one_of_each(documents)
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in marked}
    assert kept.columns == documents.columns


def test_texts_without_an_id_stay_apart(spark):
    """Made-up texts: three unrelated ones and a copy, none with an id, and one that has an id and a copy without."""
    texts = [" ".join(f"{word}{i}" for i in range(40)) for word in ("apple", "river", "stone", "cloud")]
    rows = [(None, text) for text in (*texts, texts[0])] + [(7, texts[3])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)
    assert {r["doc_id"] for r in kept if r["text"] == texts[3]} == {7}


def test_passages_match_brute_force(documents):
    seen, expected = {}, {}
    for row in sorted(documents.collect(), key=lambda r: r["doc_id"]):
        words = row["text"].split()
        gone = set()
        for i in range(len(words) - 49):
            if seen.setdefault(tuple(words[i : i + 50]), row["doc_id"]) < row["doc_id"]:
                gone.update(range(i, i + 50))
        expected[row["doc_id"]] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    found = repeated_passages.drop_repeated_passages(documents).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in found} == expected
    assert any(r["n_removed"] for r in found)


def _without_repeated_lines(texts):
    """What plain Python leaves of each text: later occurrences of two neighbouring lines go."""
    first, left = {}, {}
    for doc_id in sorted(texts):
        lines = texts[doc_id].split("\n")
        gone = set()
        for i, both in enumerate(zip(lines, lines[1:], strict=False)):
            if first.setdefault(both, (doc_id, i)) != (doc_id, i):
                gone |= {i, i + 1}
        left[doc_id] = (len(lines), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone))
    return left


def test_repeated_chunks_match_brute_force(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    found = {r["doc_id"]: tuple(r)[1:] for r in line_dedup.drop_repeated_chunks(documents).collect()}
    assert found == _without_repeated_lines(texts) and any(removed for _, removed, _ in found.values())


def test_short_passages_inside_other_text_are_found(spark):
    """Made-up documents: pairs of them share 2 to 6 lines at different places and nothing else."""
    dice = random.Random(5)
    new = lambda count: [f"line {dice.getrandbits(60)} of its own" for _ in range(count)]
    rows, shared = [], {}
    for pair in range(120):
        passage = new(dice.randint(2, 6))
        for doc_id in (2 * pair, 2 * pair + 1):
            rows.append((doc_id, "\n".join([*new(dice.randint(0, 9)), *passage, *new(dice.randint(0, 9))])))
        shared[2 * pair + 1] = len(passage)
    found = line_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found if r["n_removed"]} == shared


def test_lines_that_only_share_a_hash_stay(spark, monkeypatch):
    """Every two lines get the same hash here, so only their bytes tell them apart."""
    real = line_dedup.repeated_pairs
    monkeypatch.setattr(line_dedup, "repeated_pairs", lambda texts: real(texts).withColumn("pair", F.lit(1).cast("long")))
    docs = spark.createDataFrame([(1, "a\nb\nc"), (2, "x\na\nb"), (3, "b\nc")], "doc_id long, text string")
    assert {r["n_removed"] for r in line_dedup.drop_repeated_chunks(docs).collect()} == {0}


def test_odd_rows(odd_documents):
    marked = exact_dedup.mark_copies(odd_documents).collect()
    assert len(marked) == 11
    same = [r for r in marked if r["doc_id"] in (1, 2)]
    assert {r["keep_id"] for r in same} == {1} and sum(r["kept"] for r in same) == 1
    empty = [r for r in marked if r["text_sha256"] == hashlib.sha256(b"").hexdigest()]
    assert len(empty) == 4 and {r["keep_id"] for r in empty} == {5}
    kept = exact_dedup.drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 6
    near = simhash.near_duplicates(odd_documents).collect()
    assert len(near) == 11 and {r["component_id"] for r in near if r["fingerprint"] == "0" * 16} == {3}
    assert simhash.keep_one_of_each(odd_documents).count() == len({r["component_id"] for r in near})
    lines = line_dedup.drop_repeated_chunks(odd_documents).collect()
    assert len(lines) == 11 and sum(r["text"] is None for r in lines) == 2
    assert len(repeated_passages.drop_repeated_passages(odd_documents).collect()) == 11


def test_empty_tables(documents):
    none = documents.limit(0)
    for operator in (
        exact_dedup.mark_copies, exact_dedup.drop_copies, simhash.near_duplicates, simhash.keep_one_of_each,
        line_dedup.drop_repeated_chunks, repeated_passages.drop_repeated_passages,
    ):
        assert operator(none).count() == 0, operator
