"""Pack tokenized documents into sequences of a fixed length.

Which lengths go together is a linear program over the length histogram: use
as few sequences as possible so that the chosen combinations of lengths cover
every count.  Multiplicative weights solve it: a knapsack prices the room of a
sequence, combinations near its best value share the sequences, and a length
gains weight while they cover too little of it and loses weight when they cover
too much.  The average over the later rounds is a fractional solution.  It is rounded to
whole sequences, and the pieces that these leave are packed best-fit, longest first.
The histogram has at most one entry per length, so this part is as small for any
corpus.  Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..tables import read_table
from .bpe import SPLIT_PATTERN, parse_vocabulary, text_encoder
from .rows import map_batches, stored, texts
from .tokens import TOKENIZER_FILE, shared_vocabulary, tokenizer_path

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

KNAPSACKS = 60          # rounds of the linear program
SETTLING = 30           # first rounds, whose weights are still far off; the solution is the average of the others
COMBINATIONS = 2000     # combinations that share the sequences in one round
TOLERANCE = 0.0005      # how far below the best value a combination may be, as a share of a sequence
WEIGHT_STEP = 0.6       # how fast weights follow what is covered
ROUNDED_SHARES = (1, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0)  # of the rounded combinations; those of the best plan are used
PIECES_PER_GROUP = 50_000

LONGEST_BLANK = 100_000  # white space in a row that the library is given to split; it fails at some length beyond
LONG_BLANK = re.compile(r"\s{%d}" % LONGEST_BLANK)

Pattern = tuple[tuple[int, int], ...]  # (length, how many of it), one sequence


def knapsack_values(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """The highest total price that fits each room up to ``capacity``; lengths are sorted and may repeat."""
    best = np.zeros(capacity + 1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        n = fitting[room]
        best[room] = max(best[room - 1], (best[room - lengths[:n]] + prices[:n]).max(initial=0))
    return best


def near_best_combinations(lengths: np.ndarray, counts: np.ndarray, prices: np.ndarray, capacity: int,
                           random: np.random.Generator) -> np.ndarray:
    """Draw combinations that fit ``capacity``, the likelier the nearer they are to the knapsack's best value.

    One row per combination holds positions in ``lengths``, in ascending order;
    the position after the last stands for room left free.
    """
    best, free = knapsack_values(lengths, prices, capacity), len(lengths)
    rest = np.arange(capacity + 1)[:, None] - lengths
    loss = np.where(rest >= 0, best[:, None] - best[np.maximum(rest, 0)] - prices, np.inf)
    shares = np.column_stack([counts / counts.sum() * np.exp(-loss / TOLERANCE), np.exp(-best / TOLERANCE) / free])
    until = np.cumsum(shares, axis=1)
    until = (until / until[:, -1:] + np.arange(capacity + 1)[:, None]).ravel()  # ascending over all rooms
    room, drawn = np.full(COMBINATIONS, capacity), []
    while room.any():
        found = np.searchsorted(until, room + random.random(COMBINATIONS), side="right") - room * (free + 1)
        drawn.append(np.minimum(found, free))
        room = np.where(drawn[-1] == free, 0, room - lengths[np.minimum(drawn[-1], free - 1)])
    return np.sort(np.column_stack(drawn), axis=1)


def fractional_cover(histogram: dict[int, int], capacity: int) -> dict[Pattern, float]:
    """How often to use each combination, in fractions, so that about every count is covered."""
    lengths = np.array(sorted(length for length, n in histogram.items() if n))
    counts = np.array([histogram[int(length)] for length in lengths], float)
    each = float(lengths @ counts) / capacity / COMBINATIONS
    random, log_weights, uses = np.random.default_rng(0), np.zeros(len(lengths)), Counter()
    for number in range(KNAPSACKS):
        drawn = near_best_combinations(lengths, counts, lengths / capacity + TOLERANCE * log_weights, capacity, random)
        covered = np.bincount(drawn.ravel(), minlength=len(lengths) + 1)[:-1] * each / counts
        log_weights -= WEIGHT_STEP * (np.minimum(covered, 4) - 1)
        if number >= SETTLING:
            for row in drawn.tolist():
                uses[tuple(row)] += each / (KNAPSACKS - SETTLING)
    cover: Counter = Counter()
    for row, times in uses.items():
        cover[tuple((int(lengths[at]), n) for at, n in Counter(row).items() if at < len(lengths))] += times
    return cover


def whole_uses(cover: dict[Pattern, float], histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """``cover`` rounded up to whole uses, as far as the counts reach.

    Combinations that leave the least room and have the fewest pieces come
    first, which spares short pieces for the rest.
    """
    def order(pattern: Pattern):
        return capacity - sum(length * n for length, n in pattern), sum(n for _, n in pattern), -cover[pattern], pattern

    left, rounded = Counter(histogram), []
    for pattern in sorted(cover, key=order):
        times = min(ceil(cover[pattern]), *(left[length] // n for length, n in pattern))
        if times:
            rounded.append((pattern, times))
            left.subtract({length: n * times for length, n in pattern})
    return rounded


def pack_histogram(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Sequences for ``histogram`` (count by length) as patterns and their numbers of uses.

    Never more sequences than best-fit alone gives.
    """
    if not any(histogram.values()):
        return []
    rounded = whole_uses(fractional_cover(histogram, capacity), histogram, capacity)

    def plan(share: float) -> list[tuple[Pattern, int]]:
        used, left = rounded[:int(len(rounded) * share)], Counter(histogram)
        for pattern, times in used:
            left.subtract({length: n * times for length, n in pattern})
        return used + best_fit(left, capacity)

    return min(map(plan, ROUNDED_SHARES), key=lambda packed: sum(times for _, times in packed))


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Longest first, each into the fullest sequence with room; equal sequences are handled as one."""
    open_: list[Counter] = [Counter() for _ in range(capacity + 1)]  # by free room: pattern -> sequences
    for length in sorted(histogram, reverse=True):
        n = histogram[length]
        room = length
        while n and room <= capacity:
            if not open_[room]:
                room += 1
                continue
            pattern, times = open_[room].popitem()
            used = min(n, times)
            if times > used:
                open_[room][pattern] = times - used
            open_[room - length][_with(pattern, length)] += used
            n -= used
            room = max(length, room - length) if room - length >= length else room
        if n:
            each = capacity // length
            if n // each:
                open_[capacity - each * length][((length, each),)] += n // each
            if n % each:
                open_[capacity - (n % each) * length][((length, n % each),)] += 1
    return [(pattern, times) for patterns in open_ for pattern, times in patterns.items()]


def _with(pattern: Pattern, length: int) -> Pattern:
    if pattern[-1][0] == length:
        return (*pattern[:-1], (length, pattern[-1][1] + 1))
    return (*pattern, (length, 1))


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, packed: list[tuple[Pattern, int]]):
        ranges: dict[int, list[tuple[int, int, int, int]]] = {}
        taken: Counter = Counter()
        sequence = 0
        for pattern, times in packed:
            offset = 0
            for length, each in pattern:
                ranges.setdefault(length, []).append((taken[length], each, sequence, offset))
                taken[length] += each * times
                offset += each * length
            sequence += times
        self.ranges = {length: np.array(rows).T for length, rows in ranges.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence numbers and offsets of pieces given by length and rank among that length."""
        sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            first, each, sequence, offset = self.ranges[int(length)]
            row = np.searchsorted(first, ranks[at], side="right") - 1
            within = ranks[at] - first[row]
            sequences[at] = sequence[row] + within // each[row]
            offsets[at] = offset[row] + within % each[row] * length
        return sequences, offsets


@lru_cache(maxsize=4)
def library_encoding(content: bytes) -> tiktoken.Encoding:
    """The tokenizer of a vocabulary file's content, built once per Python worker."""
    vocabulary = parse_vocabulary(content)
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens=vocabulary.special)


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_LENGTH,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize every text, end it with the end token and cut it where it exceeds ``capacity``.

    One row per piece: the key, ``piece``, ``start``, ``length`` and
    ``ids_crc32``.  All pieces but the first are full.  Null texts are empty:
    one piece that holds the end token.
    """
    content = shared_vocabulary(docs.sparkSession, vocabulary_path)
    names = ["piece", "start", "length", "ids_crc32"]

    def encoded(text_: str) -> list[int]:
        if len(text_) >= LONGEST_BLANK and LONG_BLANK.search(text_):
            return [number for piece in text_encoder(content.value).piece_ids(text_) for number in piece]
        return library_encoding(content.value).encode(text_, allowed_special="all")

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, rows = [], []
        for owner, text_ in enumerate(texts(batch.column(1))):
            ids = np.array([*encoded(text_), END_OF_DOCUMENT], "<u4")
            cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
            for number, (start, end) in enumerate(zip(cuts, cuts[1:])):
                owners.append(owner)
                rows.append((number, start, end - start, zlib.crc32(ids[start:end].tobytes())))
        columns = list(zip(*rows)) or [()] * 4
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(columns[0], pa.int32()),
                                           *(pa.array(c, pa.int64()) for c in columns[1:])], [key, *names])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(key, text), convert, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack(pieces: DataFrame, order: list[str], capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` is between 1 and ``capacity``.

    ``order`` names columns that tell pieces apart.  Pieces of one length are
    numbered in hashed groups of bounded size, so a length that most pieces
    share is spread over many tasks.  No pieces give no rows.
    """
    histogram = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(pack_histogram(histogram, capacity)))  # grows with the lengths, not the corpus
    groups = F.greatest(F.lit(1), (F.col("pieces of length") / PIECES_PER_GROUP).cast("int"))
    counted = pieces.groupBy("length").agg(F.count("*").alias("pieces of length"))
    grouped = pieces.join(F.broadcast(counted), "length").withColumn("group", F.pmod(F.xxhash64(*order), groups))
    sizes = grouped.groupBy("length", "group").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = (grouped.withColumn("rank", F.row_number().over(Window.partitionBy("length", "group").orderBy(*order)) - 1)
              .join(sizes.select("length", "group", before.alias("before")), ["length", "group"])
              .select(*pieces.columns, (F.col("before") + F.col("rank")).alias("rank")))

    names = [*pieces.columns, "sequence_id", "offset"]

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = places.value.find(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names)

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in pieces.schema)
    return map_batches(ranked, convert, f"{kinds}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``): one row per piece with its place."""
    pieces = stored(token_pieces(docs, vocabulary_path, capacity), "token-pieces")
    return pack(pieces, ["doc_id", "piece"], capacity)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_documents(read_table(spark, sf_dir, "documents"), tokenizer_path(TOKENIZER_FILE))
