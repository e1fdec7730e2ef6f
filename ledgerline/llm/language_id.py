"""Language identification with interpolated Kneser-Ney character models.

All languages share one sorted array of n-gram hashes per order, beside a
matrix with each language's log probability, so one binary search serves them
all. A text is scored by its distinct words; its language is the one with the
lowest cross-entropy per character. Texts unlike anything in the labelled rows
are rejected by a threshold calibrated on rows kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, list_ends, map_text, slices
from ledgerline.session import ship_library

ORDER = 5
TRAINING_TEXTS = 800
CALIBRATION_QUANTILE = 0.999
TOLERANCE = 1.75
PRIOR_CHARS = 50
SCORED_WORDS = 30_000
UNDETERMINED = "und"
_ANY_WORD = pa.array(["abcde"])  # for a model that knows no words: long enough for every order


def _ngrams(words: pa.StringArray, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the 1 to ``order`` characters that end at each character of " word ".

    Returns them with each character's word and its place in the word; n-grams
    that would begin before the word are 0.
    """
    padded = pc.binary_join_element_wise(pa.scalar(" "), words, pa.scalar(" "), "")
    chars = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    length = pc.utf8_length(padded).to_numpy()
    owner = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(chars)) - np.repeat(np.cumsum(length) - length, length)
    hashes, last = [], np.zeros(len(chars), np.uint64)
    for n in range(order):
        char = np.zeros(len(chars), np.uint64)
        char[n:] = chars[: max(0, len(chars) - n)]
        last = (last ^ (char + np.uint64(n + 1))) * np.uint64(0x9E3779B97F4A7C15)
        last ^= last >> np.uint64(29)
        hashes.append(np.where(place >= n, last, np.uint64(0)))
    return hashes, owner, place


def _clean(words: pa.StringArray) -> pa.StringArray:
    """Lower-case words with everything but letters as single spaces; marks without a letter are no word."""
    letters = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", " ")
    return pc.if_else(pc.match_substring_regex(letters, r"\p{L}"), pc.utf8_trim(letters, " "), "")


def _words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Word offsets of each text, the distinct word at each place, and the distinct words."""
    lists = pc.ascii_split_whitespace(filled(texts))
    words = lists.flatten().dictionary_encode()
    return list_ends(lists), words.indices.to_numpy(), _clean(words.dictionary)


@dataclass
class LanguageModel:
    """Sorted n-gram hashes with a column of values per language."""

    languages: list[str]
    keys: list[np.ndarray]
    values: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    unseen: np.ndarray
    expected: np.ndarray
    threshold: np.ndarray

    def word_scores(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Negative log probability of each word by language, and its characters."""
        hashes, owner, place = _ngrams(words, len(self.keys))
        scores = np.zeros((len(words), len(self.languages)))
        at = np.flatnonzero(place > 0)  # the leading space is given
        total = np.zeros((len(at), len(self.languages)), np.float32)
        open_ = np.arange(len(at))
        for n in range(len(self.keys) - 1, -1, -1):
            here = at[open_]
            key = hashes[n][here]
            slot = np.minimum(np.searchsorted(self.keys[n], key), len(self.keys[n]) - 1)
            found = (self.keys[n][slot] == key) & (key != 0)
            total[open_[found]] += self.values[n][slot[found]]
            open_, here, whole = open_[~found], here[~found], key[~found] != 0
            if n and len(open_):
                context = np.where(whole, hashes[n - 1][here - 1], np.uint64(0))
                slot = np.minimum(np.searchsorted(self.contexts[n], context), len(self.contexts[n]) - 1)
                known = (self.contexts[n][slot] == context) & whole
                total[open_[known]] += self.backoff[n][slot[known]]
        total[open_] += self.unseen
        for k in range(len(self.languages)):
            scores[:, k] = -np.bincount(owner[at], total[:, k], len(words))
        return scores, np.where(pc.utf8_length(words).to_numpy() > 0, np.bincount(owner[at], minlength=len(words)), 0)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each text by language (nats), and the characters scored."""
        ends, index, words = _words_of(texts)
        parts = [self.word_scores(words.slice(at, SCORED_WORDS)) for at in range(0, max(1, len(words)), SCORED_WORDS)]
        scores, chars = (np.concatenate(x) for x in zip(*parts))
        scores[chars == 0] = 0
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        n = np.bincount(owner, chars[index], len(texts))
        total = np.stack([np.bincount(owner, scores[index, k], len(texts)) for k in range(len(self.languages))], 1)
        return total / np.maximum(n, 1)[:, None], n

    def choose(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best language of each text, its cross-entropy and posterior, the characters, and whether it is accepted."""
        entropy, n = self.entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(best)), best]
        odds = np.exp(-np.minimum(n, PRIOR_CHARS)[:, None] * (entropy - lowest[:, None]))
        settled = (lowest * n + self.expected[best] * PRIOR_CHARS) / (n + PRIOR_CHARS)
        return best, lowest, 1 / odds.sum(1), n, (n > 0) & (settled <= self.threshold[best])


def fit(words: pa.StringArray, counts: np.ndarray, languages: list[str], order: int = ORDER) -> LanguageModel:
    """Interpolated Kneser-Ney models from the count of each word (row) in each language (column)."""
    hashes, owner, place = _ngrams(words, order)
    tables = []
    for n in range(order):
        at = np.flatnonzero((hashes[n] != 0) & (place > 0))
        keys, first, group = np.unique(hashes[n][at], return_index=True, return_inverse=True)
        raw = np.stack([np.bincount(group, counts[owner[at], k], len(keys)) for k in range(len(languages))], 1)
        tables.append([keys, at[first], raw])
    for n in range(order - 1):  # lower orders count the distinct characters before them
        keys, first, raw = tables[n]
        longer = tables[n + 1]
        suffix = np.searchsorted(keys, hashes[n][longer[1]])
        followed = np.stack([np.bincount(suffix, longer[2][:, k] > 0, len(keys)) for k in range(len(languages))], 1)
        tables[n][2] = np.where((place[first] == n)[:, None] & (n > 0), raw, followed)
    size = len(tables[0][0]) + 1
    model = LanguageModel(languages, [], [], [], [], np.zeros(0), np.zeros(len(languages)), np.full(len(languages), np.inf))
    for n, (keys, first, count) in enumerate(tables):
        once, twice = (count == 1).sum(0), (count == 2).sum(0)
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        context = hashes[n - 1][first - 1] if n else np.zeros(len(first), np.uint64)
        contexts, group = np.unique(context, return_inverse=True)
        total = np.stack([np.bincount(group, count[:, k], len(contexts)) for k in range(len(languages))], 1)
        kinds = np.stack([np.bincount(group, count[:, k] > 0, len(contexts)) for k in range(len(languages))], 1)
        weight = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        below = np.exp(model.values[n - 1][np.searchsorted(model.keys[n - 1], hashes[n - 1][first])]) if n else 1 / size
        share = np.maximum(count - discount, 0) / np.maximum(total, 1)[group]
        model.keys.append(keys)
        model.values.append(np.log(share + weight[group] * below).astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append(np.log(weight).astype(np.float32))
        if not n:
            model.unseen = np.log(weight[0] / size).astype(np.float32)
    return model


def train(labelled: DataFrame, text: str = "text", label: str = "lang", texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit and calibrate on a bounded sample: about ``texts_per_language`` whole texts of each label, chosen by their hash.

    Rows without text or label are left out; without any other rows, the model finds no language. Copies of a text count once, both in the
    sample and in the share that is drawn, so that it is neither larger nor smaller
    whatever repeats. One text in eight is kept out of
    the counts and sets the rejection threshold of its language.
    """
    spark = labelled.sparkSession
    ship_library(spark)
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).dropna()
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.countDistinct(F.xxhash64("text")).alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return fit(_ANY_WORD, np.ones((1, 1)), [UNDETERMINED])
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / F.lit(1_000_000.0)
    chosen = rows.where(draw < share[F.col("label")]).select("text", "label", (F.pmod(F.crc32("text"), F.lit(8)) == 0).alias("kept_out")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            for language in pc.unique(part.column("label")):
                own = part.filter(pc.equal(part.column("label"), language))
                _, index, words = _words_of(own.column("text"))
                n = np.bincount(index, minlength=len(words))
                yield pa.RecordBatch.from_arrays([words, pa.array(n), pa.array([language.as_py()] * len(words), pa.string())], ["word", "n", "label"])

    known = chosen.where(~F.col("kept_out")).select("text", "label")
    found = known.mapInArrow(count, "word string, n long, label string").where("word != ''").groupBy("word", "label").agg(F.sum("n").alias("n")).toArrow()
    words = found.column("word").combine_chunks().dictionary_encode()
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    counts = np.zeros((len(words.dictionary), len(languages)))
    counts[words.indices.to_numpy(), np.searchsorted(languages, found.column("label").to_pylist())] = found.column("n").to_numpy()
    model = fit(words.dictionary, counts, languages) if len(counts) else fit(_ANY_WORD, np.ones((1, len(languages))), languages)
    shared = spark.sparkContext.broadcast(model)

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        entropy, n = shared.value.entropies(part.column("text"))
        own = np.searchsorted(languages, part.column("label").to_pylist())
        return pa.RecordBatch.from_arrays([part.column("label"), pa.array(entropy[np.arange(len(own)), own]), pa.array(n)], ["label", "entropy", "n"])

    scored = map_text(chosen.where("kept_out").select("text", "label"), "text", score, "label string, entropy double, n double").where("n > 0")
    calibration = scored.groupBy("label").agg((F.sum(F.col("entropy") * F.col("n")) / F.sum("n")).alias("mean"), F.collect_list(F.struct("entropy", "n")).alias("all"))
    for r in calibration.collect():  # bounded by the sample
        k = languages.index(r.label)
        settled = [(x.entropy * x.n + r["mean"] * PRIOR_CHARS) / (x.n + PRIOR_CHARS) for x in r["all"]]
        model.expected[k], model.threshold[k] = r["mean"], TOLERANCE * np.quantile(settled, CALIBRATION_QUANTILE)
    return model


def identify(documents: DataFrame, model: LanguageModel, text: str = "text", carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Language of every whole text: the columns ``carry``, then ``language``, ``score`` (0 to 1),
    ``cross_entropy`` and ``accepted``.

    Texts that are null or have no letter are ``und`` with score 0 and not
    accepted. ``accepted`` is also false where the cross-entropy exceeds the
    language's calibrated threshold. Equal cross-entropies go to the language
    first in order. One row per input row; other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(part: pa.RecordBatch) -> pa.RecordBatch:
        best, lowest, score, n, accepted = shared.value.choose(part.column(0))
        names = np.where(n > 0, np.array(shared.value.languages, object)[best], UNDETERMINED)
        known = names != UNDETERMINED
        found = [pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0)), pa.array(lowest), pa.array(accepted & known)]
        return pa.RecordBatch.from_arrays([*part.columns[1:], *found], [*carry, "language", "score", "cross_entropy", "accepted"])

    carried = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in carry)
    rows = documents.select(F.col(text).alias("_text"), *carry)
    return map_text(rows, "_text", predict, f"{carried}, language string, score double, cross_entropy double, accepted boolean")
