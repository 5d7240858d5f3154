"""Duplicates, repeated passages, neighbours and packing against brute force."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerflow.llm import near_duplicates, neighbors, packing, repeated_spans
from ledgerflow.llm.components import components
from ledgerflow.llm.suffixes import suffix_array
from ledgerflow.llm.tokens import TOKENIZER_FILE, tokenizer_path


def corpus(seed=3):
    """Invented texts: groups of edited copies, shared passages and odd ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " ", "one two", "ONE two", "\x00" * 900, "ab" * 700, "ab" * 700]
    passage = " ".join(rng.choices(words, k=120))
    for _ in range(12):
        base = rng.choices(words, k=150)
        for edits in (0, 0, 2, 5, 9):
            copy = base.copy()
            for at in rng.sample(range(150), edits):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
        texts.append(" ".join(rng.choices(words, k=40)) + passage + rng.choice(words))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, 0) for i, text in enumerate(corpus())], "doc_id long, text string, n_shingles int").repartition(4)


@pytest.mark.parametrize("block, crowd", [(near_duplicates.BLOCK_SHINGLES, near_duplicates.CROWD), (300, near_duplicates.CROWD), (300, 1)])
def test_near_duplicates(docs, monkeypatch, block, crowd):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    sets = []
    for text in corpus():
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {row.doc_id: (row.n_shingles, row.component_id) for row in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("crowd", [near_duplicates.CROWD, 2])
def test_candidates_behind_a_dissimilar_text(spark, monkeypatch, crowd):
    """Two similar sets meet in one band only, where the smallest id belongs to a longer set unlike both."""
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    short = np.arange(1000, 1000 + near_duplicates.BANDS * near_duplicates.BAND_REGISTERS).astype("<u2")
    similar, longer = short.copy(), short + np.uint16(700)
    similar[near_duplicates.BAND_REGISTERS::near_duplicates.BAND_REGISTERS] += 300
    longer[:near_duplicates.BAND_REGISTERS] = short[:near_duplicates.BAND_REGISTERS]
    rows = [(1, 600, bytearray(longer.tobytes())), (2, 300, bytearray(short.tobytes())), (3, 310, bytearray(similar.tobytes()))]
    sets = spark.createDataFrame(rows, "id long, n_shingles long, registers binary")
    found = components(near_duplicates._candidates(sets, 75)).collect()
    groups = [{row.component for row in found if row.node.id == number} for number in (2, 3)]
    assert groups[0] & groups[1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(101, 100), (101, 101)], "a long, b long")
    found = {row.node: row.component for row in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_suffix_array():
    rng = random.Random(1)
    for _ in range(200):
        data = bytes(rng.choices(b"ab\x00c"[:rng.randint(1, 4)], k=rng.randint(0, 60)))
        assert suffix_array(np.frombuffer(data, np.uint8), 99).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("crowd, size, chunk", [(repeated_spans.CROWD, 400, repeated_spans.CHUNK), (1, 400, 700), (repeated_spans.CROWD, 200, 700)])
def test_repeated_passages(docs, monkeypatch, crowd, size, chunk):
    monkeypatch.setattr(repeated_spans, "CROWD", crowd)
    stretches = repeated_spans.stretches

    def in_chunks(*args):
        repeated_spans.CHUNK = chunk
        return stretches(*args)

    monkeypatch.setattr(repeated_spans, "stretches", in_chunks)
    texts = [(text or "").encode() for text in corpus()]
    seen = {}
    for number, text in enumerate(texts):
        for start in range(len(text) - size + 1):
            seen.setdefault(text[start:start + size], []).append((number, start))
    covered = [np.zeros(len(text), bool) for text in texts]
    for places in seen.values():
        for number, start in places if len(places) > 1 else ():
            covered[number][start:start + size] = True
    found = {row.doc_id: row for row in repeated_spans.remove_repeats(docs, window=size).collect()}
    assert len(found) == len(texts)
    for number, (text, gone) in enumerate(zip(texts, covered)):
        row = found[number]
        assert bytes(row.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(text), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum())


def test_repeats_are_cut_out_in_place(spark):
    """Invented texts beside columns named like those of the operator."""
    shared = " ".join(f"w{i}" for i in range(70))
    rows = [(1, f"first {shared} é", "x", 1), (2, f"{shared} second", None, 2), (3, None, "y", 3), (4, "", "z", 4), (5, "é" * 150, "é", 5), (6, "x" + "é" * 150, "é", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string, id int")
    found = {row.doc_id: tuple(row) for row in repeated_spans.drop_repeats(docs, window=200).collect()}
    assert found == {1: (1, "first é", "x", 1), 2: (2, "second", None, 2), 3: rows[2], 4: rows[3], 5: (5, "", "é", 5), 6: (6, "x", "é", 6)}
    assert repeated_spans.drop_repeats(docs.limit(0)).columns == docs.columns


def test_empty_tables(docs):
    none = docs.limit(0)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0
    assert packing.packed_documents(none, tokenizer_path(TOKENIZER_FILE)).count() == 0


def test_neighbors(spark):
    """Invented vectors: some equal, some that cannot be compared."""
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[::7] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (3050, [None] * 16)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbors.nearest(frame, frame.where("vec_id % 50 = 0")).collect()
    exact = vectors.astype(np.float64)
    norms = np.sqrt((exact * exact).sum(axis=1))
    got: dict[int, list] = {}
    for row in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(row.query_id, []).append(row.vec_id)
        assert abs(row.score - exact[row.query_id] @ exact[row.vec_id] / norms[row.query_id] / norms[row.vec_id]) < 1e-12
    assert sorted(got) == list(range(0, 3000, 50)) and all(len(ids) == 5 for ids in got.values())
    assert got[0] == [7, 14, 21, 28, 35]
    hits = 0
    for query, ids in got.items():
        scores = exact @ exact[query] / norms / norms[query]
        scores[query] = -2
        hits += sum(scores[i] >= np.sort(scores)[-5] - 1e-12 for i in ids)
    assert hits >= 0.9 * 5 * len(got)


@pytest.mark.parametrize("size, copies", [(2, 0), (6, 0), (50, 0), (200, 3)])
def test_neighbors_in_small_tables(spark, size, copies):
    """Invented vectors: too few for a search to stop at the query or its copies."""
    vectors = np.random.default_rng(size).standard_normal((size, 16))
    vectors[1:1 + copies] = vectors[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = neighbors.nearest(frame, frame.where("vec_id = 0")).collect()
    assert sorted(row["rank"] for row in found) == list(range(1, min(5, size - 1) + 1))
    assert all(row.vec_id != 0 for row in found)


def test_packing(spark):
    texts = [None, "", *("token " * n for n in (1, 5, 700, 900, 1300, 2046, 2047, 2048, 5000))] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.packed_documents(docs, tokenizer_path(TOKENIZER_FILE)).collect()
    sequences: dict[int, list] = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_LENGTH
    for number in range(len(texts)):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == number)
        assert [p[0] for p in pieces] == list(range(len(pieces)))
        assert all(length == packing.SEQUENCE_LENGTH for _, _, length in pieces[1:])
        assert [start for _, start, _ in pieces] == [sum(p[2] for p in pieces[:i]) for i in range(len(pieces))]
    assert len(sequences) <= 1 + -(-sum(row.length for row in rows) // packing.SEQUENCE_LENGTH)


def test_pieces_hold_the_tokens_of_the_library(spark):
    texts = ["", "one two  three\n", "<|endoftext|> é 你好", "a" + " " * 300_000 + "b", "word " * 3_000]
    library = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, piece string")
    rows = {(row.doc_id, row.piece): row for row in packing.packed_documents(docs, tokenizer_path(TOKENIZER_FILE)).collect()}
    for number, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for (_, piece), row in sorted((item for item in rows.items() if item[0][0] == number)):
            assert row.ids_crc32 == zlib.crc32(ids[row.start:row.start + row.length].tobytes())
        assert row.start + row.length == len(ids)


def test_pack_histogram_places_everything():
    rng = random.Random(2)
    histogram = {length: rng.randint(1, 40) for length in rng.sample(range(1, 200), 60)}
    packed = packing.pack_histogram(histogram, 200)
    placed = {length: sum(times * n for pattern, times in packed for size, n in pattern if size == length) for length in histogram}
    assert placed == histogram
    assert all(sum(length * n for length, n in pattern) <= 200 for pattern, _ in packed)
    assert sum(times for _, times in packed) <= sum(times for _, times in packing.best_fit(histogram, 200))


def test_linear_program_gives_most_sequences():
    rng = random.Random(5)
    histogram = Counter(min(2048, int(rng.lognormvariate(5.8, 1)) + 1) for _ in range(5_000))
    cover = packing.fractional_cover(histogram, 2048)
    covered = Counter()
    for pattern, times in cover.items():
        assert sum(length * n for length, n in pattern) <= 2048
        for length, n in pattern:
            covered[length] += n * times
    assert sum(min(covered[length], n) for length, n in histogram.items()) > 0.8 * sum(histogram.values())
    rounded = {pattern for pattern, _ in packing.whole_uses(cover, histogram, 2048)}
    packed = packing.pack_histogram(histogram, 2048)
    sequences = sum(times for _, times in packed)
    assert sum(times for pattern, times in packed if pattern in rounded) > sequences / 2
    assert sequences <= sum(times for _, times in packing.best_fit(histogram, 2048))


def test_pack_histogram_of_few_lengths():
    for histogram, sequences in (({}, 0), ({1: 5}, 1), ({10: 3}, 3), ({7: 100}, 100), ({6: 10, 4: 10}, 10)):
        assert sum(times for _, times in packing.pack_histogram(histogram, 10)) == sequences
