"""Remove long passages that occur more than once in a corpus.

A suffix array finds every repeated string, but one over a whole corpus does
not fit any machine.  So strings that may be equal are first brought together:
in each window of the wanted length the 40-byte piece of smallest hash is its
anchor, and equal windows have equal anchors and equal text around them.
Stretches of text whose anchor context occurs once cannot hold a repeat.  The
others are compared within their context: stretches with the same text are
repeats of each other, and different ones go into one suffix array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..tables import read_table
from .hashing import SubstringHashes, mix
from .rows import map_batches, new_name, stored, text_bytes
from .suffixes import shares_prefix, suffix_array

WINDOW = 400        # bytes of the shortest repeat, unless given
ANCHOR = 40         # bytes of an anchor
CHUNK = 1 << 19     # window starts hashed at once; long texts take several
BATCH = 1 << 19     # bytes in one suffix array
CROWD = 1000        # texts of one context beyond which single windows are counted instead

_PLACE_BITS = np.uint64(20)
_PLACE = np.uint64((1 << 20) - 1)
_LEFT = np.uint64(0x5851F42D4C957F2D)


def stretches(text: bytes, window: int = WINDOW) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one anchor: context hash, hash of their text, first start, number of starts.

    Every window belongs to one run.  Runs are split where windows reach
    further left of the anchor than right of it, so that all windows of a run
    contain the same context of about half a window.
    """
    whole, slack = np.frombuffer(text, np.uint8), window - ANCHOR
    half = slack // 2
    for chunk in range(0, len(whole) - window + 1, CHUNK):
        data = whole[chunk:chunk + CHUNK + window - 1]
        hashes = SubstringHashes(data)
        pieces = hashes.windows(ANCHOR)
        pieces = pieces & ~_PLACE | np.arange(len(pieces), dtype=np.uint64)
        anchors = (_sliding_minimum(pieces, slack + 1) & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        anchor = anchors[first]
        right, left = last >= anchor - half, first < anchor - half
        contexts = np.concatenate([hashes.of(anchor[right], anchor[right] + ANCHOR + half),
                                   hashes.of(anchor[left] - half - 1, anchor[left] + ANCHOR) ^ _LEFT])
        starts = np.concatenate([np.maximum(first, anchor - half)[right], first[left]])
        ends = np.concatenate([last[right], np.minimum(last, anchor - half - 1)[left]])
        yield contexts, hashes.of(starts, ends + window), starts + chunk, ends - starts + 1


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values, from running minima in both directions of blocks."""
    padded = np.full(-(-len(values) // size) * size, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values) - size + 1], behind[size - 1:len(values)])


def repeated_starts(texts: list[bytes], window: int = WINDOW) -> list[np.ndarray]:
    """Per text the starts of windows that occur elsewhere in ``texts``, by one suffix array."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    order = suffix_array(data, window)
    same = shares_prefix(data, order, window)
    ends = np.cumsum([len(text) for text in texts])
    inside = order + window <= ends[np.minimum(np.searchsorted(ends, order, side="right"), len(ends) - 1)]
    group = np.concatenate([[0], np.cumsum(~same)])
    repeated = np.zeros(len(data) + 1, bool)
    repeated[order[inside & (np.bincount(group, inside)[group] > 1)]] = True
    return [np.flatnonzero(repeated[end - len(text):end]) for text, end in zip(texts, ends)]


def _runs(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and number of each run of consecutive values."""
    cut = np.flatnonzero(np.diff(starts, prepend=-2) != 1)
    return starts[cut], np.diff(np.append(cut, len(starts)))


def _stretch_table(docs: DataFrame, window: int) -> DataFrame:
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, parts = [np.empty(0, np.int64)], [(np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 2]
        for owner, text in enumerate(text_bytes(batch.column(1))):
            for part in stretches(text, window):
                owners.append(np.full(len(part[0]), owner))
                parts.append(part)
        context, content, start, count = (np.concatenate(column) for column in zip(*parts))
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.concatenate(owners))), pa.array(context.view(np.int64)),
                                           pa.array(content.view(np.int64)), pa.array(start), pa.array(count.astype(np.int32))],
                                          ["id", "context", "content", "start", "count"])

    return map_batches(docs, convert, "id long, context long, content long, start long, count int")


def _sorted_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Window runs that different texts of one context share, by suffix arrays over many contexts at a time."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        found: list[tuple[int, int, int]] = []
        for (_, number, start, alone, _), starts in zip(rows, repeated_starts([row[4] for row in rows], window)):
            if alone and len(starts):
                found += [(number, start + first, count) for first, count in zip(*(x.tolist() for x in _runs(starts)))]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["id", "start", "count"])

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size > BATCH and row[0] != rows[-1][0]:
                    yield search(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4])
        if rows:
            yield search(rows)

    return (texts.select("context", "id", "start", "alone", "text").repartition("context").sortWithinPartitions("context")
            .mapInArrow(run, "id long, start long, count long"))


def _counted_repeats(texts: DataFrame, window: int) -> DataFrame:
    """The same for contexts with too many texts for one task: every window is counted by its hash."""
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = [SubstringHashes(np.frombuffer(text, np.uint8)).windows(window) for text in batch.column(3).to_pylist()]
        sizes = [len(h) for h in hashes]
        owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        offsets = np.concatenate([np.empty(0, np.int64), *(np.arange(size) for size in sizes)])
        return pa.RecordBatch.from_arrays([batch.column(0).take(owner), pa.array(batch.column(1).to_numpy()[owner.to_numpy()] + offsets),
                                           batch.column(2).take(owner), pa.array(np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64))],
                                          ["id", "start", "alone", "window"])

    windows = map_batches(texts.select("id", "start", "alone", "text"), convert, "id long, start long, alone boolean, window long")
    repeated = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1").select("window")
    return windows.where("alone").join(repeated, "window").select("id", "start", F.lit(1).cast("long").alias("count"))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """All windows of ``docs`` (``id``, ``text``) that occur more than once, as runs: ``id``, ``start``, ``count``."""
    found = _stretch_table(docs, window)
    contexts = found.groupBy("context").agg(F.count("*").alias("times"), F.min("content").alias("low"), F.max("content").alias("high"))
    shared = stored(found.join(contexts.where("times > 1"), "context")
                    .select("context", "content", "id", "start", "count", (F.col("low") != F.col("high")).alias("mixed")), "shared-stretches")
    runs = ["id", "start", F.col("count").cast("long").alias("count")]
    copies = shared.where("not mixed").select(*runs)

    place = F.struct("id", "start", "count")
    contents = stored(shared.where("mixed").groupBy("context", "content").agg(F.count("*").alias("times"), F.min(place).alias("place")), "contents")
    copied = shared.where("mixed").join(contents.where("times > 1").select("context", "content"), ["context", "content"]).select(*runs)

    crowds = contents.groupBy("context").agg(F.count("*").alias("texts")).withColumn("crowded", F.col("texts") > CROWD).select("context", "crowded")
    wanted = contents.join(crowds, "context").groupBy("place.id").agg(F.collect_list(F.struct(
        "context", "place.start", "place.count", (F.col("times") == 1).alias("alone"), "crowded")).alias("wanted"))

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(w["context"], number, w["start"], w["alone"], w["crowded"], text[w["start"]:w["start"] + w["count"] + window - 1])
                for number, text, places in zip(batch.column(0).to_pylist(), text_bytes(batch.column(1)), batch.column(2).to_pylist()) for w in places]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary()]
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["context", "id", "start", "alone", "crowded", "text"])

    texts = stored(map_batches(docs.join(wanted, "id").select("id", "text", "wanted"), cut,
                               "context long, id long, start long, alone boolean, crowded boolean, text binary"), "contested-texts")
    return (copies.unionByName(copied).unionByName(_sorted_repeats(texts.where("not crowded"), window))
            .unionByName(_counted_repeats(texts.where("crowded"), window)))


def _with_runs(docs: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """``docs`` and, last, the runs of each text's repeated windows; null for none."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    runs = repeated_windows(texts, window).groupBy(F.col("id").alias("repeats of")).agg(F.collect_list(F.struct("start", "count")).alias("repeats"))
    return docs.join(runs, docs[f"`{key}`"] == runs["repeats of"], "left").select(*(docs[f"`{name}`"] for name in docs.columns), runs["repeats"].alias(new_name(docs, "repeats")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """For every text: ``key``, ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed``, ``n_spans``.

    A byte goes if a string of ``window`` bytes over it also starts anywhere
    else, in the same text or another; all occurrences go, judged on the texts
    as given.  Strings never run across texts.  Null texts are empty.  Keys are
    unique integers; other columns are not looked at.
    """
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [_without(text, runs, window) for text, runs in zip(text_bytes(batch.column(1)), batch.column(2).to_pylist())]
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(b"".join, columns[0]), pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          [key, "kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select(F.col(key).cast("long").alias(key), text)
    return map_batches(_with_runs(texts, key, text, window), convert, f"`{key}` long, kept binary, n_bytes long, n_removed long, n_spans long")


def drop_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with the same bytes taken out of ``text``; all rows and other columns stay.

    A passage may begin or end within a character, and what is left of such a
    character goes too.  Null texts stay null.
    """
    names, at = docs.columns, docs.columns.index(text)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns, runs = batch.columns[:-1], batch.column(len(names))
        if runs.null_count < len(runs):
            columns[at] = pa.array([whole if repeats is None else "".join(part.decode(errors="ignore") for part in _without(whole.encode(), repeats, window)[0])
                                    for whole, repeats in zip(columns[at].to_pylist(), runs.to_pylist())], pa.string())
        return pa.RecordBatch.from_arrays(columns, names)

    return map_batches(_with_runs(docs, key, text, window), convert, docs.schema)


def _without(text: bytes, runs: list[dict] | None, window: int) -> tuple[list[bytes], int, int, int]:
    """The pieces of the text without the windows of ``runs``, its size, the bytes and the maximal spans removed."""
    kept, end, spans = [], 0, 0
    for start, stop in sorted((run["start"], run["start"] + run["count"] + window - 1) for run in runs or ()):
        if start > end or not spans:
            kept.append(text[end:start])
            spans += 1
        end = max(end, stop)
    kept.append(text[end:])
    return kept, len(text), len(text) - sum(map(len, kept)), spans


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's size, what repeated passages took from it and a digest of the rest."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
