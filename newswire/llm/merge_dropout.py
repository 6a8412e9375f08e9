"""Subword encoding with merge dropout: varied segmentations that decode to the same text.

Byte-pair encoding merges the neighbouring symbols whose merged piece ranks best, again
and again. Dropout skips a candidate merge with a set chance, so that a model meets the
same word in several segmentations. Here a keyed hash decides instead of a random
generator: the same seed gives the same ids on every run and every machine. The key holds
the document and the word's place in it, so every occurrence of a word draws its own merges.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache, cached_property
from hashlib import blake2b
from heapq import heapify, heappop, heappush
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newswire.llm.words import mix

#: SentencePiece writes a space as this character.
SPACE = "▁"
#: Spaces stay with the word after them; no piece has one further in.
WORD = re.compile(" +[^ ]*")
#: Words whose usual segmentation a worker remembers; beyond that it starts anew.
REMEMBERED = 600_000
#: Units up to this long are segmented many at a time.
SHORT = 48
#: Symbols of the units that are segmented together: few enough for the processor's cache.
TOGETHER = 1 << 15
#: Spreads the numbers of one unit's draws, and the places of its characters.
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Bits of the hashes of pairs.
SLOT_BITS = 20


class PairTable:
    """Looks up values of pairs of small numbers.

    A pair's hash leads to its place in the sorted keys. Only where several pairs share a hash is the place searched for.
    """

    def __init__(self, values: dict[tuple[int, int], int], size: int, missing: int) -> None:
        keys = np.array([a * size + b for a, b in values] + [size * size])
        order = np.argsort(keys)
        self.keys, self.values = keys[order], np.array([*values.values(), missing], np.int32)[order]
        self.size, self.missing = size, np.int32(missing)
        slots = self._slots(self.keys)
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        self.places[slots] = np.arange(len(keys))
        self.shared = np.bincount(slots, minlength=1 << SLOT_BITS) > 1

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * STEP >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a.astype(np.int64) * self.size + b
        slots = self._slots(keys)
        at = self.places[slots]
        if len(several := np.flatnonzero(self.shared[slots])):
            at[several] = np.searchsorted(self.keys, keys[several])
        return np.where(self.keys[at] == keys, self.values[at], self.missing)

    @cached_property
    def single(self) -> dict[int, int]:
        """The same for one pair at a time, by ``a * size + b``."""
        return dict(zip(self.keys[:-1].tolist(), self.values[:-1].tolist()))


class DropoutEncoder:
    """Encodes with a SentencePiece BPE model that falls back to bytes.

    Each occurrence of a word draws its own merges. One that skips none takes the word's usual ids.
    Every character within a piece must be a piece itself, as the library's trainer sees to.
    """

    def __init__(self, model: str, dropout: float, seed: int) -> None:
        pieces = SentencePieceProcessor(model_file=model)
        size = pieces.get_piece_size()
        usual = [i for i in range(size) if not (pieces.is_byte(i) or pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_unused(i))]
        ids = {pieces.id_to_piece(i): i for i in usual}
        self.bytes = {int(pieces.id_to_piece(i)[1:-1], 16): i for i in range(size) if pieces.is_byte(i)}
        values = [b""] * size
        for piece, i in ids.items():
            values[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            values[i] = bytes([value])
        self.values = pa.array(values, pa.binary())
        #: ``size`` stands for a character without a piece, and for no merge; it ranks last.
        self.none = size
        self.ranks = np.full(size + 1, size, np.int32)
        self.ranks[usual] = np.unique([-pieces.get_score(i) for i in usual], return_inverse=True)[1]
        self.characters = np.full(0x110000, size, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
        # A space mark in the text itself is spelt in bytes, or it would decode to a space.
        self.characters[[ord(" "), ord(SPACE)]] = ids[SPACE], size
        pairs = {
            (ids[p[:k]], ids[p[k:]]): i for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids
        }
        self.merged = PairTable(pairs, size + 1, size)
        #: Neighbours within some piece. No merge joins others, so texts fall apart between them.
        self.joined = PairTable({(ids[p[k]], ids[p[k + 1]]): 1 for p in ids for k in range(len(p) - 1)}, size + 1, 0)
        self.limit = np.uint64(dropout * 2**32)
        self.salt = np.frombuffer(blake2b(str(seed).encode(), digest_size=8).digest(), np.uint64)
        #: The usual ids of a word and how many merges lead to them; -1 if several of its units have merges.
        self.words: dict[str, tuple[bytes, int]] = {}

    def _skipped(self, keys: np.ndarray, turn: np.ndarray | int) -> np.ndarray:
        """Whether units skip the merge that comes up as their ``turn``-th."""
        return mix(keys + np.multiply(turn, STEP, dtype=np.uint64, casting="unsafe")) >> np.uint64(32) < self.limit

    def _segment_short(self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, keys: np.ndarray | None) -> None:
        """Process the agendas of many units side by side, one merge of each at a time.

        ``symbols`` holds all units' characters. In the end each piece stands where it begins,
        and -1 where another character of it was. Each row of the table is one unit, closed by a
        symbol that joins nothing. ``best`` ranks the merge of a symbol with the next one, ``into``
        is its outcome; ``before`` and ``after`` tell where the neighbours are.
        """
        width = int(sizes.max()) + 1
        columns = np.arange(width)
        inside = (columns < sizes[:, None]).ravel()
        places = (starts[:, None] + columns).ravel()[inside]
        table = np.full(len(starts) * width, self.none, np.int32)
        table[inside] = symbols[places]
        into = np.full_like(table, self.none)
        into[:-1] = self.merged(table[:-1], table[1:])
        best = self.ranks[into]
        before, after = np.arange(len(table)) - 1, np.arange(len(table)) + 1
        rows = np.arange(len(starts))
        for turn in count():
            left = rows * width + best.reshape(-1, width)[rows].argmin(1)
            going = best[left] < self.none
            rows, left = rows[going], left[going]
            if not len(rows):
                break
            skipped = np.zeros(len(rows), dtype=bool) if keys is None else self._skipped(keys[rows], turn)
            best[left[skipped]] = self.none
            left = left[~skipped]
            right = after[left]
            end = after[right]
            table[left], table[right], best[right] = into[left], -1, self.none
            after[left], before[end] = end, left
            changed = np.concatenate((left, before[left]))
            into[changed] = self.merged(table[changed], table[np.concatenate((end, left))])
            best[changed] = self.ranks[into[changed]]
        symbols[places] = table[inside]

    def _segment_long(self, symbols: np.ndarray, key: np.ndarray | None) -> None:
        """The same for one unit of any length, whose agenda is a heap: best rank first, then leftmost.

        An entry joins the symbols at ``left`` and ``right`` and is void once either has changed.
        """
        size, table, pairs = len(symbols), symbols.tolist(), self.merged.single
        before, after = list(range(-1, size)), list(range(1, size + 1))
        turns = repeat(False) if key is None else (skip for first in count(0, 4096) for skip in self._skipped(key, np.arange(first, first + 4096)).tolist())
        into = self.merged(symbols[:-1], symbols[1:])
        agenda = [(rank, k, k + 1, k + 2, i) for k, (rank, i) in enumerate(zip(self.ranks[into].tolist(), into.tolist())) if i != self.none]
        heapify(agenda)
        while agenda:
            _, left, right, end, piece = heappop(agenda)
            if after[left] != right or after[right] != end or next(turns):
                continue
            table[left], table[right] = piece, -1
            after[left], after[right], before[end] = end, 0, left
            for a, b in ((before[left], left), (left, end)):
                if a >= 0 and b < size and (i := pairs.get(table[a] * self.merged.size + table[b])) is not None:
                    heappush(agenda, (int(self.ranks[i]), a, b, after[b], i))
        symbols[:] = table

    def _segment(self, words: list[str], drawn: np.ndarray | None = None) -> tuple[list[bytes], list[int]]:
        """The ids of each word, 32 bits each, and its merges as in ``self.words``; without ``drawn`` keys none is skipped."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols, ends = self.characters[text], np.cumsum([len(w) for w in words])
        begins = np.ones(len(text), dtype=bool)
        begins[1:] = self.joined(symbols[:-1], symbols[1:]) == 0
        begins[ends[:-1]] = True
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(text))
        # Only units with merges are numbered within their word.
        owner = np.searchsorted(ends, starts, side="right")
        merging = np.bincount(owner[sizes > 1], minlength=len(words))
        number = np.cumsum(sizes > 1) - 1 - (np.cumsum(merging) - merging)[owner]
        keys = None if drawn is None else mix(drawn[owner] + number.astype(np.uint64) * self.salt)
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 1]
        short = order[sizes[order] <= SHORT]
        # Only units of about the same length share a table.
        table = sizes[short] // 4 + SHORT * (np.cumsum(sizes[short]) // TOGETHER)
        for units in np.split(short, np.flatnonzero(np.diff(table)) + 1):
            if len(units):
                self._segment_short(symbols, starts[units], sizes[units], None if keys is None else keys[units])
        for unit in order[len(short) :]:
            self._segment_long(symbols[starts[unit] : starts[unit] + sizes[unit]], None if keys is None else keys[unit : unit + 1])
        # Up to four ids begin at a character: its piece, or the bytes of one that has none.
        ids = np.full((len(text), 4), -1, np.int32)
        ids[:, 0] = symbols
        merges = np.where(merging > 1, -1, np.add.reduceat(symbols < 0, ends - np.diff(ends, prepend=0)))
        strange, which = np.unique(text[symbols == self.none], return_inverse=True)
        spelt = [[self.bytes[b] for b in chr(c).encode("utf-8", "surrogatepass")] for c in strange]
        ids[symbols == self.none] = np.array([s + [-1] * (4 - len(s)) for s in spelt], np.int32).reshape(-1, 4)[which]
        cuts = (4 * np.concatenate(([0], np.cumsum((ids >= 0).sum(1))[ends - 1]))).tolist()
        packed = ids[ids >= 0].tobytes()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:])], merges.tolist()

    def encode(self, text: str, document: int = 0) -> list[int]:
        """The ids of a text; ``document`` is a number that its draws depend on."""
        return np.frombuffer(self.encode_packed([text], [document])[0], np.int32).tolist()

    def encode_packed(self, texts: list[str], documents: list[int]) -> list[bytes]:
        """The same for many texts, 32 bits for each id."""
        split = [WORD.findall(f" {text}") if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        if not words:
            return [b""] * len(texts)
        new = set(words).difference(self.words)
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = set(words)
        if new:
            listed = list(new)
            self.words.update(zip(listed, zip(*self._segment(listed))))
        coded, merges = map(list, zip(*map(self.words.__getitem__, words)))
        if self.limit:
            sizes = np.array([len(w) for w in split])
            place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            drawn = mix(np.repeat(mix(np.array(documents, np.uint64) + self.salt), sizes) + place.astype(np.uint64) * STEP)
            merges = np.array(merges)
            varied, keys = merges < 0, mix(drawn)
            left = np.flatnonzero(merges > 0)
            for turn in count():
                left = left[merges[left] > turn]
                if not len(left):
                    break
                skipped = self._skipped(keys[left], turn)
                varied[left[skipped]] = True
                left = left[~skipped]
            chosen = np.flatnonzero(varied)
            for some in np.split(chosen, range(50_000, len(chosen), 50_000)):
                if len(some):
                    for k, ids in zip(some.tolist(), self._segment([words[k] for k in some], drawn[some])[0]):
                        coded[k] = ids
        ends = np.cumsum([len(w) for w in split]).tolist()
        return [b"".join(coded[a:b]) for a, b in zip([0, *ends], ends)]

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded, to the last white space."""
        return self.decode_many(pa.array([ids], pa.list_(pa.int32())))[0].as_py().decode("utf-8", "surrogatepass")

    def decode_many(self, tokens: pa.ListArray) -> pa.Array:
        """The same for many texts, as UTF-8; a null or empty list gives an empty text."""
        sizes = pc.list_value_length(tokens).fill_null(0).to_numpy(zero_copy_only=False)
        values = self.values.take(tokens.flatten())
        if not len(values):
            return pa.array([b""] * len(tokens), pa.binary())
        # The values lie end to end, so each text is a range of their bytes, after the space put before it.
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int32)[np.concatenate(([0], np.cumsum(sizes)))]
        kept = np.delete(np.frombuffer(data, np.uint8)[: bounds[-1]], bounds[:-1][sizes > 0])
        bounds = (bounds - np.concatenate(([0], np.cumsum(sizes > 0)))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(tokens), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])


@cache
def _encoder(model: str, dropout: float, seed: int) -> DropoutEncoder:
    return DropoutEncoder(model, dropout, seed)


def _encode(batches: Iterator[pa.RecordBatch], options: tuple) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(*options)
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.slice(first, 256)
            documents = [int.from_bytes(blake2b(str(i).encode(), digest_size=8).digest()) for i in part.column("id").to_pylist()]
            ids = [np.frombuffer(t, np.int32) for t in encoder.encode_packed([t or "" for t in part.column("text").to_pylist()], documents)]
            ends = np.cumsum([0, *map(len, ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([part.column("id"), tokens], ["id", "tokens"])


def _decode(batches: Iterator[pa.RecordBatch], options: tuple) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(*options)
    for batch in batches:
        for first in range(0, len(batch), 256):
            part = batch.slice(first, 256)
            texts = encoder.decode_many(part.column("tokens")).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("tokens"), texts], ["id", "tokens", "text"])


def encode_with_dropout(
    docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """``(id, tokens)`` per row of ``docs``: the text's ids under merge dropout.

    ``model`` is the path of a SentencePiece BPE model with byte fallback. With a dropout
    of 0 the ids are the model's own. A null or empty text has no ids. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(lambda batches: _encode(batches, (model, dropout, seed)), f"id {kind}, tokens array<int>")


def decode_tokens(encoded: DataFrame, model: str) -> DataFrame:
    """``(id, tokens, text)`` for ``(id, tokens)``: the texts that were encoded."""
    kind = encoded.schema["id"].dataType.simpleString()
    return encoded.select("id", "tokens").mapInArrow(
        lambda batches: _decode(batches, (model, 0.0, 0)), f"id {kind}, tokens array<int>, text string"
    )
