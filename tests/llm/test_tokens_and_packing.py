"""Token counts and packing against the tokenizers themselves."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from streetcourt.llm import packing, token_counts
from streetcourt.llm.batches import sized_batches
from streetcourt.llm.words import split_words

ODD_TEXTS = ["", "a" * 3000, "🧬\n" * 900, " " * 5000, "ab" * 2500 + " x" + "é" * 1000, "</s> <unk>", "İ ǅ it's 12!? ẞ"]


def test_chunked_counts_equal_whole_counts():
    from tests.llm.conftest import invented_texts

    counter = token_counts.PieceCounter(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL_FILE), 300, 20)
    texts = invented_texts(30) + ODD_TEXTS
    assert counter.counts(texts) == [len(ids) for ids in counter.model.encode(texts)]


def test_words_encode_as_in_their_text():
    from tests.llm.conftest import invented_texts

    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE), remembered=500)
    texts = invented_texts(30) + ODD_TEXTS + ["<|endoftext|>, <|ENDOFTEXT|> a\x1cb", "'s 'tis don't."]
    expected = [np.array(encoder.model.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert [encoder.encode([t])[0] for t in texts] == expected == encoder.encode(texts)


def test_many_texts_split_into_the_words_of_each():
    texts = ["b  a\tb\n", None, "", " a", "x\x1cy \x0b\x0c é", "  "]
    words, which, ends = split_words(pa.array(texts))
    assert sorted(words.to_pylist()) == ["a", "b", "x\x1cy", "é"]
    found = [words.to_pylist()[i] for i in which]
    split = [found[i:j] for i, j in zip([0, *ends], ends)]
    assert split == [[w.decode() for w in (text or "").encode().split()] for text in texts]


def test_texts_are_read_in_parts_of_bounded_size():
    texts = ["x" * n for n in (3, 3, 50, 3, 3, 3, 0)]
    parts = [part.column("text").to_pylist() for part in sized_batches([pa.record_batch({"text": texts}), pa.record_batch({"text": pa.array([], pa.string())})], 10)]
    assert sum(parts, []) == texts and all(sum(map(len, part[1:])) < 10 for part in parts)


@pytest.mark.parametrize("capacity", [16, 24, 2048])
def test_plans_use_every_piece_once(capacity):
    dice = np.random.default_rng(capacity)
    lengths = np.minimum(dice.geometric(3 / capacity, 5000), capacity)
    histogram = {int(n): int(c) for n, c in zip(*np.unique(lengths, return_counts=True), strict=True)}
    plan = packing.plan_sequences(histogram, capacity)
    used = {}
    for sequence, count in plan:
        assert sum(sequence) <= capacity
        for length in sequence:
            used[length] = used.get(length, 0) + count
    assert used == histogram
    assert sum(count for _, count in plan) <= 1.02 * -(-int(lengths.sum()) // capacity) + 1
    assert packing.plan_sequences({}, capacity) == []


def test_packed_pieces_rebuild_the_documents(documents, odd_documents):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.MODEL_FILE))
    pieces = packing.pack(documents, sequence_tokens=64).toPandas()
    for row in documents.collect():
        ids = np.array([*model.encode(row["text"], add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == row["doc_id"]].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[:-1] == 64).all()
        for piece in own.itertuples():
            assert zlib.crc32(ids[piece.start : piece.start + piece.length].tobytes()) == piece.ids_crc32
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64
    odd = packing.pack(odd_documents).toPandas()
    assert (odd.piece == 0).sum() == 11
    assert packing.pack(documents.limit(0)).count() == 0


def test_token_counts_of_odd_rows(documents, odd_documents):
    rows = token_counts.token_counts(odd_documents, limit=2).collect()
    assert len(rows) == 11
    assert {(r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in rows if r["doc_id"] in (3, 4)} == {(0, 0, False)}
    assert token_counts.token_counts(documents.limit(0)).count() == 0
