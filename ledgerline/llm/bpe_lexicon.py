"""BPE encoding with a shared-suffix lexicon of frequent words, and decoding.

The most frequent pieces of the corpus are compiled, with their ids, into a
minimal acyclic transducer: words share prefixes and suffixes, and the numbers
on the arcs of a word's path sum to its place in the table of ids. Executors
map the file into memory. Pieces outside the lexicon are merged by rank, all
pieces of a slice at once, so the result never depends on the lexicon.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import list_ends, map_text, slices
from ledgerline.llm.word_pieces import LONG_PIECE, PieceEncoder, byte_symbols, cut, encode_texts, token_bytes, vocabulary_json
from ledgerline.session import checkpointed, ship_library

MIN_SHARE = 1 / 500_000


class Merger(PieceEncoder):
    """Merges words by rank. Every step merges the lowest-ranked pair of each word still open."""

    def __init__(self, definition: str):
        super().__init__(definition)
        parsed = json.loads(definition)
        vocab = parsed["model"]["vocab"]
        self.of_byte = np.zeros(256, np.int64)
        for char, byte in byte_symbols().items():
            self.of_byte[byte] = vocab[char]
        pairs = [(vocab[a], vocab[b], vocab[a + b]) for a, b in parsed["model"]["merges"]]
        keys = np.array([a << 20 | b for a, b, _ in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], np.iinfo(np.int64).max), np.append(order, 0)
        self.made = np.array([c for _, _, c in pairs], np.int64)

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Ids of each word that the pre-tokenizer keeps whole."""
        ends = _offsets(words)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[_first(words) : _first(words) + ends[-1]]
        symbols, owner = self.of_byte[data], np.repeat(np.arange(len(words)), np.diff(ends))
        done_symbols, done_owner = [], []
        none = len(self.made)
        while len(symbols):
            keys = symbols[:-1] << 20 | symbols[1:]
            at = np.searchsorted(self.keys, keys)
            rank = np.where((self.keys[at] == keys) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.minimum.reduceat(rank, starts)
            least = np.repeat(least, np.diff(np.append(starts, len(symbols))))
            open_ = least < none
            if not open_.all():
                done_symbols.append(symbols[~open_])
                done_owner.append(owner[~open_])
                symbols, owner, rank, least = symbols[open_], owner[open_], rank[open_], least[open_]
                if not len(symbols):
                    break
            hit = rank == least
            where = np.arange(len(hit))
            run = where - np.maximum.accumulate(np.where(hit, -1, where))
            hit &= run % 2 == 1  # of overlapping pairs the first, third, ... merge
            symbols = np.where(hit, self.made[np.minimum(rank, none - 1)], symbols)
            keep = ~np.append(False, hit[:-1])
            symbols, owner = symbols[keep], owner[keep]
        if not done_owner:
            return pa.ListArray.from_arrays(pa.array(np.zeros(len(words) + 1, np.int32)), pa.array([], pa.uint32()))
        owner, symbols = np.concatenate(done_owner), np.concatenate(done_symbols)
        order = np.argsort(owner, kind="stable")
        counts = np.bincount(owner, minlength=len(words))
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(symbols[order].astype(np.uint32)))


def _first(words: pa.Array) -> int:
    return int(np.frombuffer(words.buffers()[1], np.int32)[words.offset])


def _offsets(words: pa.Array) -> np.ndarray:
    """Byte offsets of a binary array's values from its first."""
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return offsets - offsets[0]


def compile_lexicon(words: list[bytes], ids: list[list[int]]) -> np.ndarray:
    """Minimal transducer of distinct words as one array of numbers.

    States are built from sorted words; a finished state is replaced by an
    equal one made before, so that suffixes are shared. An arc holds its
    target and how many words come before those behind it.
    """
    order = sorted(range(len(words)), key=words.__getitem__)
    states: dict[tuple, int] = {}
    arcs: list[tuple] = []
    sizes: list[int] = []

    def finish(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in states:
            states[key] = len(arcs)
            arcs.append(key)
            sizes.append(node[0] + sum(sizes[target] for _, target in node[1]))
        return states[key]

    path: list[list] = [[0, []]]
    last = b""
    for i in order:
        word, shared = words[i], 0
        while shared < min(len(word), len(last)) and word[shared] == last[shared]:
            shared += 1
        for depth in range(len(last), shared, -1):
            path[depth - 1][1].append((last[depth - 1], finish(path.pop())))
        path += [[0, []] for _ in range(len(word) - shared)]
        path[-1][0] = 1
        last = word
    for depth in range(len(last), 0, -1):
        path[depth - 1][1].append((last[depth - 1], finish(path.pop())))
    root = finish(path[0])
    keys, targets, skipped = [], [], []
    for state, (final, out) in enumerate(arcs):
        before = final
        for byte, target in out:
            keys.append(state << 8 | byte)
            targets.append(target)
            skipped.append(before)
            before += sizes[target]
    ends = np.cumsum([0] + [len(ids[i]) for i in order])
    flat = [x for i in order for x in ids[i]]
    parts = [keys, targets, skipped, [a[0] for a in arcs], ends, flat]
    return np.concatenate([[root], [len(p) for p in parts], *parts]).astype(np.int64)


class Lexicon:
    """A compiled lexicon, read where it lies in the mapped file."""

    def __init__(self, table: np.ndarray):
        self.root, at, views = int(table[0]), 7, []
        for n in table[1:7]:
            views.append(table[at : at + int(n)])
            at += int(n)
        self.keys, self.targets, self.skipped, self.final, self.ends, self.ids = views

    def find(self, words: pa.BinaryArray) -> np.ndarray:
        """Each word's number, or -1. All words step through the automaton together."""
        ends = _offsets(words)
        data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[_first(words) :]
        place = np.full(len(words), -1, np.int64)
        if not len(self.keys):
            return place
        alive = np.arange(len(words))
        state, number = np.full(len(words), self.root), np.zeros(len(words), np.int64)
        at, length = ends[:-1], np.diff(ends)
        step = 0
        while len(alive):
            over = length[alive] == step
            stop = alive[over]
            place[stop] = np.where(self.final[state[over]] == 1, number[over], -1)
            alive, state, number = alive[~over], state[~over], number[~over]
            key = state << 8 | data[at[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            ok = self.keys[arc] == key
            alive, arc = alive[ok], arc[ok]
            state, number = self.targets[arc], number[ok] + self.skipped[arc]
            step += 1
        return place

    def lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.ends.astype(np.int32)), pa.array(self.ids.astype(np.uint32)))


def piece_counts(documents: DataFrame, text: str = "text") -> DataFrame:
    """How often each piece (a word with the space before it) occurs in all texts."""
    ship_library(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.set_cpu_count(1)
        for part in slices(batches, text):
            found = pc.value_counts(cut(part.column(text)).flatten())
            yield pa.RecordBatch.from_arrays([found.field(0), found.field(1)], ["piece", "n"])

    return documents.select(text).mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))


_OPENED: dict[str, tuple] = {}


def _opened(name: str, definition: str) -> tuple[Lexicon, Merger, pa.BinaryArray]:
    """The worker's lexicon, merger and token bytes, made once in each Python process."""
    if name not in _OPENED:
        _OPENED.clear()
        _OPENED[name] = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r")), Merger(definition), token_bytes(definition)
    return _OPENED[name]


def encode_documents(documents: DataFrame, text: str = "text", key: str = "doc_id", min_share: float = MIN_SHARE, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every whole text.

    Returns ``key``, ``ids`` (binary: unsigned 32-bit little-endian numbers) and
    ``decoded`` (string) per row. A
    null or empty text has no ids and decodes to an empty text. Repeated rows
    stay repeated; other columns are not read.
    """
    spark = documents.sparkSession
    definition = vocabulary_json(vocabulary)
    counts = checkpointed(piece_counts(documents, text))
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most 1 / min_share pieces can be this frequent, whatever the corpus, and none is long.
    words = [r.piece for r in counts.where((F.col("n") >= min_share * total) & (F.octet_length("piece") <= LONG_PIECE)).select("piece").collect()]
    ids = Merger(definition).encode(pa.array(words, pa.string())).to_pylist()
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerline-lexicon-"), name)
    np.save(path, compile_lexicon([w.encode() for w in words], ids))
    spark.sparkContext.addFile(path)
    shared = spark.sparkContext.broadcast(definition)

    def encode(part: pa.RecordBatch) -> pa.RecordBatch:
        lexicon, merger, tokens = _opened(name, shared.value)

        def pieces(distinct: pa.StringArray) -> pa.ListArray:
            place = lexicon.find(distinct.cast(pa.binary()))
            unseen = place < 0
            known = lexicon.lists()
            place[unseen] = len(known) + np.arange(unseen.sum())
            return pa.concat_arrays([known, merger.encode(distinct.filter(pa.array(unseen)))]).take(pa.array(place))

        ids, ends = encode_texts(part.column(text), pieces)
        whole = tokens.take(pa.array(ids))
        at = _offsets(whole)[ends]
        data = memoryview(whole.buffers()[2] or b"")[_first(whole) :]
        decoded = [bytes(data[a:b]).decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:])]
        packed = memoryview(ids.astype("<u4").tobytes())
        binary = pa.array([packed[4 * a : 4 * b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
        return pa.RecordBatch.from_arrays([part.column(key), binary, pa.array(decoded, pa.string())], [key, "ids", "decoded"])

    kind = documents.schema[key].dataType.simpleString()
    return map_text(documents.select(key, text), text, encode, f"`{key}` {kind}, ids binary, decoded string")
