"""Byte-level BPE by prefix dynamic programming.

A sequence of BPE tokens is an encoding exactly when every two neighbouring
tokens are the encoding of their own joined bytes.  So each prefix of a string
has one valid last token: the only token ending there that fits the last token
of the prefix before it.  Storing that token per prefix gives the whole
encoding by walking back, lets a string grow without starting over, and, with
a token count beside it, answers how many tokens any prefix has.

Texts are first cut by a split pattern into short pieces that are encoded on
their own.  Pieces repeat, so a task remembers the ones it has met.
"""

from __future__ import annotations

import base64
import json
from bisect import bisect_right
from functools import lru_cache

import regex

# How byte-level BPE vocabularies cut texts: contractions, then runs of
# letters, digits or other characters with one leading blank, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A piece's end is settled once this many characters follow it: contractions
# look two characters ahead, white space one.
LOOKAHEAD = 2

REMEMBERED_PIECES = 450_000
REMEMBERED_PAIRS = 1_000_000
LONGEST_REMEMBERED = 64


class Vocabulary:
    """Token bytes by id; a lower id among merged tokens is an earlier merge."""

    def __init__(self, ids: dict[bytes, int], special: dict[str, int] | None = None):
        self.ids = ids
        self.special = special or {}
        self.tokens = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, number in ids.items():
            self.tokens[number] = token
        for text, number in self.special.items():
            self.tokens[number] = text.encode()


def parse_vocabulary(content: bytes) -> Vocabulary:
    """Read a rank file (a base64 token and its rank per line) or a ``tokenizer.json``."""
    if not content.lstrip().startswith(b"{"):
        pairs = (line.split() for line in content.splitlines() if line.strip())
        return Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs})
    document = json.loads(content)
    special = {token["content"]: token["id"] for token in document["added_tokens"]}
    byte_of = {char: value for value, char in enumerate(byte_characters())}
    ids = {bytes(byte_of[char] for char in token): number
           for token, number in document["model"]["vocab"].items() if token not in special}
    return Vocabulary(ids, special)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a ``tokenizer.json`` vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take,
    in order, the characters from U+0100 on.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in own else chr(next(others)) for byte in range(256)]


class PrefixEncoder:
    """Encodes byte strings by the last valid token of each of their prefixes."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._fits: dict[tuple[int, int], bool] = {}
        lengths: dict[bytes, set[int]] = {}
        for token in vocabulary.ids:
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self._lengths = {end: sorted(sizes, reverse=True) for end, sizes in lengths.items()}

    def extend(self, data: bytes, last: list[int], counts: list[int]) -> None:
        """Fill ``last`` and ``counts`` up to the length of ``data``.

        ``last[i]`` is the last token of ``data[:i + 1]`` and ``counts[i]`` how
        many tokens that prefix has.  Entries already there belong to a prefix
        of ``data`` and stay as they are, so appended bytes cost only themselves.
        """
        token_of, known, lengths = self.vocabulary.ids.get, self._fits.get, self._lengths.get
        for end in range(len(last) + 1, len(data) + 1):
            for size in lengths(data[end - 3:end], (2, 1)) if end > 2 else (2, 1):
                start = end - size
                if start < 0 or (token := token_of(data[start:end])) is None:
                    continue
                if not start:
                    last.append(token)
                    counts.append(1)
                    break
                fits = known((last[start - 1], token))
                if self.fits(last[start - 1], token) if fits is None else fits:
                    last.append(token)
                    counts.append(counts[start - 1] + 1)
                    break
            else:
                raise ValueError("the vocabulary lacks a single byte")

    def prefixes(self, data: bytes) -> tuple[list[int], list[int]]:
        """Last token and token count of every prefix of ``data``."""
        last: list[int] = []
        counts: list[int] = []
        self.extend(data, last, counts)
        return last, counts

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes."""
        if len(self._fits) >= REMEMBERED_PAIRS:
            self._fits.clear()
        tokens = self.vocabulary.tokens
        fits = self._fits[left, right] = self._merged(tokens[left] + tokens[right]) == [tokens[left], tokens[right]]
        return fits

    def _merged(self, data: bytes) -> list[bytes]:
        """Plain BPE: join the neighbours of lowest id until none can be joined."""
        ids, never = self.vocabulary.ids, len(self.vocabulary.tokens)
        parts = [data[i:i + 1] for i in range(len(data))]
        ranks = [ids.get(a + b, never) for a, b in zip(parts, parts[1:])]  # of each part joined with the next
        while ranks and (rank := min(ranks)) < never:
            at = ranks.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = ids.get(parts[at - 1] + parts[at], never)
            if at < len(ranks):
                ranks[at] = ids.get(parts[at] + parts[at + 1], never)
        return parts

    def encode(self, data: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        last = self.prefixes(data)[0]
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return tuple(reversed(ids))


class PieceIds(dict):
    """Token ids by piece, found when first asked for; long pieces are not kept."""

    def __init__(self, encoder: PrefixEncoder, special: dict[str, int]):
        super().__init__()
        self.encoder = encoder
        self.special = {text: (number,) for text, number in special.items()}
        self.update(self.special)

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encoder.encode(piece.encode())
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
                self.update(self.special)
            self[piece] = ids
        return ids


class TextEncoder:
    """Encodes whole texts: cuts special tokens out, splits the rest, encodes each piece."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.pattern = regex.compile(pattern)
        self.pieces = PieceIds(PrefixEncoder(vocabulary), vocabulary.special)
        self._special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``, in order; special tokens are pieces of their own."""
        if self._special is None or not self._special.search(text):
            return self.pattern.findall(text)
        parts = self._special.split(text)
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else self.pattern.findall(part))]

    def piece_ids(self, text: str) -> list[tuple[int, ...]]:
        """Token ids of each piece of ``text``."""
        return list(map(self.pieces.__getitem__, self.split(text)))


@lru_cache(maxsize=4)
def text_encoder(content: bytes) -> TextEncoder:
    """The encoder for a vocabulary file's content, built once per Python worker."""
    return TextEncoder(parse_vocabulary(content))


class PieceCounts(dict):
    """Token counts of every byte prefix of a piece, found when first asked for."""

    def __init__(self, encoder: PrefixEncoder, special: dict[str, int]):
        super().__init__()
        self.encoder, self.special = encoder, special

    def __missing__(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if piece in self.special:
            counts = [1] * len(data)
        else:
            counts = self.encoder.prefixes(data)[1]
        found = tuple(counts)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = found
        return found


class PrefixCounter:
    """Token counts of texts and of their prefixes, from the counts kept per piece."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self.counts = PieceCounts(encoder.pieces.encoder, encoder.vocabulary.special)

    def measure(self, text: str, limit: int) -> tuple[int, int, int]:
        """Bytes and tokens of ``text``, and the bytes of its first ``limit`` tokens."""
        pieces = self.encoder.split(text)
        counts = list(map(self.counts.__getitem__, pieces))
        n_bytes, n_tokens = sum(map(len, counts)), sum([own[-1] for own in counts])
        if n_tokens <= limit:
            return n_bytes, n_tokens, n_bytes
        size = reached = 0
        for piece, own in zip(pieces, counts):
            if reached + own[-1] >= limit:
                return n_bytes, n_tokens, size + self._end_of(piece, limit - reached)
            size += len(own)
            reached += own[-1]
        return n_bytes, n_tokens, size

    def _end_of(self, piece: str, wanted: int) -> int:
        """Where the piece's token number ``wanted`` ends."""
        end = len(piece.encode())
        if piece in self.encoder.vocabulary.special:
            return end
        last, counts = self.encoder.pieces.encoder.prefixes(piece.encode())
        while counts[end - 1] > wanted:
            end -= len(self.encoder.vocabulary.tokens[last[end - 1]])
        return end


@lru_cache(maxsize=4)
def prefix_counter(content: bytes) -> PrefixCounter:
    """The counter for a vocabulary file's content, built once per Python worker."""
    return PrefixCounter(text_encoder(content))


class EditableEncoding:
    """The tokens of one text without special tokens, kept while the text is edited.

    Where a piece ends depends only on the text from its start to a few
    characters behind its end.  After an edit, pieces well before it stay, new
    ones are cut from there on, and as soon as a new piece ends where an old
    one did behind the edit, the old pieces are taken over.
    """

    def __init__(self, encoder: TextEncoder, text: str):
        self.encoder, self.text = encoder, ""
        self.ends: list[int] = []
        self.tokens: list[tuple[int, ...]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        """All token ids."""
        return [number for piece in self.tokens for number in piece]

    def append(self, addition: str) -> int:
        """Add text at the end; returns how many pieces were encoded."""
        return self.replace(len(self.text), len(self.text), addition)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Put ``new`` in place of ``text[start:stop]``; returns how many pieces were encoded."""
        keep = bisect_right(self.ends, start - LOOKAHEAD)
        shift = len(new) - (stop - start)
        old = {end + shift: i for i, end in enumerate(self.ends) if end >= stop}
        self.text = self.text[:start] + new + self.text[stop:]
        ends, tokens = self.ends[:keep], self.tokens[:keep]
        at = ends[-1] if ends else 0
        for match in self.encoder.pattern.finditer(self.text, at):
            ends.append(match.end())
            tokens.append(self.encoder.pieces[match[0]])
            if match.end() >= start + len(new) and match.end() in old:
                rest = old[match.end()] + 1
                encoded = len(ends) - keep
                self.ends = ends + [end + shift for end in self.ends[rest:]]
                self.tokens = tokens + self.tokens[rest:]
                return encoded
        encoded = len(ends) - keep
        self.ends, self.tokens = ends, tokens
        return encoded
