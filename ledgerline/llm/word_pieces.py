"""Byte-level BPE over whole texts, one distinct piece at a time.

Byte-level BPE never merges across a space that follows a non-space, so a text
may be cut before every such space and each distinct piece encoded once. Arrow
cuts the texts, numbers the distinct pieces and puts the ids back in order.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgerline.llm.batches import filled, list_ends

VOCABULARY_FILE = "byte_bpe_50k.json"
LONG_PIECE = 400
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_MARK = "\x1f"
_UNUSUAL = r"\x1f|[\s\x0b\x1c-\x1f\x{85}\p{Z}] "
_CUT = re.compile(r"(?<=\S)(?= )")


def vocabulary_json(path: str | None = None) -> str:
    """The tokenizer's definition; the path defaults to the public vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def cut(texts: pa.Array) -> pa.ListArray:
    """Each text as its list of pieces; all but the first begin with a space."""
    texts = filled(texts)
    lists = pc.split_pattern(pc.replace_substring(texts, " ", _MARK + " "), _MARK)
    unusual = pc.match_substring_regex(texts, _UNUSUAL).to_numpy(zero_copy_only=False)
    if unusual.any():  # runs of white space stay whole
        rest = pa.array([_CUT.split(t) for t in texts.filter(pa.array(unusual)).to_pylist()], pa.list_(pa.string()))
        order = np.arange(len(texts))
        order[unusual] = len(texts) + np.arange(len(rest))
        lists = pa.concat_arrays([lists, rest]).take(pa.array(order))
    return lists


def encode_texts(texts: pa.Array, encode: Callable[[pa.StringArray], pa.ListArray]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and the offsets at which each text starts and ends.

    ``encode`` returns the ids of each distinct piece.
    """
    lists = cut(texts)
    ends = list_ends(lists)
    pieces = lists.flatten().dictionary_encode()
    ids = encode(pieces.dictionary).take(pieces.indices)
    return ids.flatten().to_numpy().astype(np.uint32), list_ends(ids)[ends]


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


def token_bytes(definition: str) -> pa.BinaryArray:
    """The bytes of each id, for decoding; ids that the vocabulary lacks are empty."""
    parsed = json.loads(definition)
    symbols = byte_symbols()
    tokens = {i: bytes(symbols[c] for c in word) for word, i in parsed["model"]["vocab"].items()}
    tokens |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
    return pa.array([tokens.get(i, b"") for i in range(max(tokens) + 1)], pa.binary())


class PieceEncoder:
    """Encodes distinct pieces: splits them into words as the pre-tokenizer does and merges each distinct word once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.special = [t["content"] for t in json.loads(definition)["added_tokens"]]

    def merge(self, words: pa.BinaryArray) -> pa.ListArray:
        """Ids of each word that the pre-tokenizer keeps whole."""
        raise NotImplementedError

    def encode(self, pieces: pa.StringArray) -> pa.ListArray:
        """Ids of each piece: pre-tokenized, distinct parts merged, put together again."""
        by_library = pc.greater(pc.binary_length(pieces), LONG_PIECE)
        for token in self.special:
            by_library = pc.or_(by_library, pc.match_substring(pieces, token))
        by_library = by_library.to_numpy(zero_copy_only=False)
        parts = pa.array([[] if lib else PRETOKEN.findall(p) for p, lib in zip(pieces.to_pylist(), by_library)], pa.list_(pa.string()))
        words = parts.flatten().dictionary_encode()
        ids = self.merge(words.dictionary.cast(pa.binary())).take(words.indices)
        found = pa.ListArray.from_arrays(pa.array(list_ends(ids)[list_ends(parts)].astype(np.int32)), ids.flatten())
        if by_library.any():  # special tokens, and pieces too long to merge step by step
            rest = self.library.encode_batch_fast(pieces.filter(pa.array(by_library)).to_pylist(), add_special_tokens=False)
            order = np.arange(len(pieces))
            order[by_library] = len(pieces) + np.arange(len(rest))
            found = pa.concat_arrays([found, pa.array([e.ids for e in rest], pa.list_(pa.uint32()))]).take(pa.array(order))
        return found
