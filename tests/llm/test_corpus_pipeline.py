"""All stages on documents whose ids repeat or are missing."""

from __future__ import annotations

import random

import corpus_pipeline
from ledgerflow.llm.rows import stored


def prose(seed):
    """Invented text that passes the quality rules."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(120))


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(5)),
            (None, prose(6)), (7, prose(6)), (8, prose(6)), (9, None)]
    docs = spark.createDataFrame([(i, "s", text, len(text or "")) for i, text in rows], "doc_id long, source string, text string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
    expected = [(1, prose(1)), (2, prose(2)), (2, prose(3)), (None, prose(4)), (None, prose(5)), (7, prose(6))]
    assert sorted(((row.doc_id, row.text) for row in docs.collect()), key=str) == sorted(expected, key=str)
    packed = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert sorted((row.doc_id for row in packed), key=str) == sorted((i for i, _ in expected), key=str)
    assert len({(row.sequence_id, row.offset) for row in packed}) == len(expected)


def test_short_repeated_passages_and_extra_columns(spark):
    """Made-up documents that share 55 short words, with columns named like those the stages use."""
    shared = " ".join(random.Random(0).choices(["ab", "cde", "fghi", "jk", "lmno"], k=55))
    rows = [(i, f"{prose(10 + i)} {shared} {prose(20 + i)}", "s", f"kept {i}", i, i) for i in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, `row number` long, member int")
    for stages in (corpus_pipeline.STAGES[:-1], corpus_pipeline.STAGES[2:4]):
        kept = docs
        for _, stage in stages:
            kept = stored(stage(spark, kept, ""), "stage")
            assert kept.columns == docs.columns
        found = {row.doc_id: row for row in kept.collect()}
        assert {i: (row.kept, row["row number"], row.member) for i, row in found.items()} == {i: (f"kept {i}", i, i) for i in range(2)}
        assert all(shared not in row.text and prose(10 + i) in row.text and prose(20 + i) in row.text for i, row in found.items())


def test_empty_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
