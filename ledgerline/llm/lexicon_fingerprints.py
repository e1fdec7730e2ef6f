"""Document fingerprints from terms of middling rarity (I-Match with randomised lexicons).

A lexicon holds the terms whose inverse document frequency lies within a band.
A document's distinct lexicon terms are sorted, and those within each of several
random subsets of the lexicon are hashed. Subsets are thinned in halves, and each
document uses those in which about one of its terms is left: an edit then changes
few hashes of a long document as of a short one, and unrelated texts share none.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, list_ends, map_text
from ledgerline.session import checkpointed

SUBSETS = 32
COMMON_SHARE = 0.2
LEXICON_TERMS = 1 << 21
_MARKS = string.punctuation + "«»“”„‘’‚–—…¿¡"
_EMPTY = "0000"


def document_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct term: lower-cased words without the marks around them."""
    lists = pc.utf8_split_whitespace(pc.utf8_lower(filled(texts)))
    words = lists.flatten().dictionary_encode()
    trimmed = pc.utf8_trim(words.dictionary, _MARKS).to_pylist()
    hashes, names = np.unique(np.array([xxhash.xxh64_intdigest(w) if w else 0 for w in trimmed], np.uint64), return_inverse=True)
    text = np.repeat(np.arange(len(texts)), np.diff(list_ends(lists)))
    both = np.unique(text * (len(hashes) + 1) + names[words.indices.to_numpy()])
    text, terms = both // (len(hashes) + 1), hashes[both % (len(hashes) + 1)] if len(hashes) else np.zeros(0, np.uint64)
    return text[terms > 0], terms[terms > 0]


def learn_lexicon(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Sorted hashes of the terms within the band, counted over all documents.

    Terms in more than a fifth of all documents are too common. The rarest that
    count are in as many documents as ``LEXICON_TERMS`` equally frequent terms
    would be, so that the lexicon never holds more than that many terms. Without
    documents it is empty.
    """

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        terms, n = np.unique(document_terms(part.column(0))[1], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    counts = checkpointed(map_text(documents.select(text), text, count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")))
    rarest = (counts.agg(F.sum("n")).first()[0] or 0) / LEXICON_TERMS
    band = counts.where((F.col("n") >= max(2, rarest)) & (F.col("n") <= max(2, COMMON_SHARE * documents.count())))
    return np.sort(band.select("term").toArrow()["term"].to_numpy().view(np.uint64))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Evenly spread hashes of 64-bit values, other ones for each seed."""
    x = values ^ np.uint64(xxhash.xxh64_intdigest(b"", seed))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ x >> np.uint64(shift)) * np.uint64(factor)
    return x ^ x >> np.uint64(31)


def fingerprint_texts(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """Fingerprint of each text: its thinning, then two rows of ``SUBSETS`` hashes of four digits.

    A text without lexicon terms is known by all its terms, one without terms by itself.
    """
    text, terms = document_terms(texts)
    known = np.isin(terms, lexicon)
    known |= np.bincount(text[known], minlength=len(texts))[text] == 0
    text, terms = text[known], terms[known]
    without = np.flatnonzero(np.bincount(text, minlength=len(texts)) == 0)
    whole = [(i, xxhash.xxh64_intdigest(t)) for i, t in zip(without.tolist(), filled(texts).take(pa.array(without)).to_pylist()) if t]
    if whole:
        text, terms = np.append(text, [i for i, _ in whole]), np.append(terms, np.array([h for _, h in whole], np.uint64))
    order = np.lexsort((terms, text))
    text, terms = text[order], terms[order]
    n = np.bincount(text, minlength=len(texts))
    thinning = np.frexp(n)[1]  # so many halvings leave half a term to one term
    hashes = np.zeros((len(texts), 2, SUBSETS), np.uint16)
    for subset in range(SUBSETS):
        mixed = _mixed(terms, subset)
        for row in range(2):
            kept = np.flatnonzero(mixed >> (64 - thinning[text] - row).astype(np.uint64) == 0)
            firsts = np.flatnonzero(np.diff(text[kept], prepend=-1))
            if len(firsts):
                place = np.arange(len(kept)) - np.repeat(firsts, np.diff(np.append(firsts, len(kept))))
                sums = np.add.reduceat(_mixed(terms[kept] + place.astype(np.uint64), SUBSETS), firsts)
                hashes[text[kept][firsts], row, subset] = sums % np.uint64(0xFFFF) + np.uint64(1)
    digits = hashes.astype(">u2").tobytes().hex()
    width = 2 * SUBSETS * len(_EMPTY)
    return [f"{t:02x}{digits[i * width : (i + 1) * width]}" for i, t in enumerate(thinning.tolist())]


def likeness(a: str, b: str) -> float:
    """Estimated share of the terms of two texts that they have in common, from 0 to 1, by their fingerprints.

    With terms spread at random, the share of subsets that hold none of either
    text falls exponentially with all terms, and the share of those that agree
    with the terms that only one text has. Texts whose numbers of terms differ
    more than about twofold give 0.
    """
    if a == b:
        return 1.0
    first, second = int(a[:2], 16), int(b[:2], 16)
    width = SUBSETS * len(_EMPTY)
    level = max(first, second)
    rows = [f[2 + width * (level - own) :][:width] for f, own in ((a, first), (b, second))]
    if abs(first - second) > 1:
        return 0.0
    cells = [[row[i : i + len(_EMPTY)] for i in range(0, width, len(_EMPTY))] for row in rows]
    equal = sum(x == y for x, y in zip(*cells))
    empty = sum(x == y == _EMPTY for x, y in zip(*cells))
    if equal == empty:
        return 0.0
    return float(1 - np.log(equal / SUBSETS) / np.log(max(empty, 0.5) / SUBSETS))


def fingerprints(documents: DataFrame, lexicon: np.ndarray, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and ``fingerprint`` of every whole text; null counts as empty, and equal texts have equal fingerprints."""
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)
    kind = documents.schema[key].dataType.simpleString()

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([part.column(0), pa.array(fingerprint_texts(part.column(1), shared.value))], [key, "fingerprint"])

    return map_text(documents.select(key, text), text, run, f"`{key}` {kind}, fingerprint string")
