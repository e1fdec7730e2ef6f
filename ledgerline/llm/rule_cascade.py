"""Quality rules in a short-circuit cascade.

Every text gets its base measures. The remaining rules run in the order of
rejections per second, estimated on a bounded sample, and each sees only the
texts that passed those before it. The order changes the cost, never the
verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import filled, list_ends, map_text, slices
from ledgerline.session import ship_library

SAMPLE_ROWS = 2_000
WINDOW_WORDS = 5
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1]


def repeated_words(owner: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which words lie in a five-word window that their text has more than once.

    ``owner`` is the text of each word. Windows are told apart exactly: pairs
    of numbers are numbered anew, then pairs of those.
    """
    n = len(words) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(len(words), bool)
    width = np.int64(len(words) + 1)
    two = _numbered(words[:-1] * (words.max() + 1) + words[1:])
    four = _numbered(two[:-2] * width + two[2:])
    five = _numbered(four[:n] * (words.max() + 1) + words[WINDOW_WORDS - 1 :])
    at = np.flatnonzero(owner[:n] == owner[WINDOW_WORDS - 1 :])
    window = _numbered(owner[at] * width + five[at])
    at = at[np.bincount(window)[window] > 1]
    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW_WORDS, minlength=len(words) + 1)
    return np.cumsum(edges)[:-1] > 0


def measure(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Base measures of each whole text."""
    n = len(texts)
    lists = pc.ascii_split_whitespace(texts)
    found = lists.flatten().dictionary_encode()
    owner, words = np.repeat(np.arange(n), np.diff(list_ends(lists))), found.indices.to_numpy().astype(np.int64)
    length = pc.utf8_length(found.dictionary).to_numpy()
    real = length[words] > 0
    owner, words = owner[real], words[real]
    lines = pc.split_pattern(texts, "\n")
    line = lines.flatten().dictionary_encode()
    line_owner, line_id = np.repeat(np.arange(n), np.diff(list_ends(lines))), line.indices.to_numpy().astype(np.int64)
    full = (pc.binary_length(pc.ascii_trim_whitespace(line.dictionary)).to_numpy() > 0)[line_id]
    line_owner, line_id = line_owner[full], line_id[full]
    distinct = np.unique(line_owner * (len(line.dictionary) + 1) + line_id) // (len(line.dictionary) + 1)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": np.bincount(owner, length[words], n).astype(np.int64),
        "n_symbols": pc.count_substring_regex(texts, r"[#*$%&|<>]").to_numpy().astype(np.int64),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": np.bincount(owner, repeated_words(owner, words), n).astype(np.int64),
    }


def _share(texts: pa.StringArray, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).to_numpy() / np.maximum(pc.utf8_length(texts).to_numpy(), 1)


# A rule gets texts and their measures and says which texts it rejects.
Rule = Callable[[pa.StringArray, dict[str, np.ndarray]], np.ndarray]
RULES: dict[str, Rule] = {
    "symbols": lambda texts, m: m["n_symbols"] > 0.1 * m["n_words"],
    "word_length": lambda texts, m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 12 * m["n_words"]),
    "repeated_lines": lambda texts, m: m["n_dup_lines"] > 0.5 * (pc.count_substring(texts, "\n").to_numpy() + 1),
    "capitals": lambda texts, m: _share(texts, r"\p{Lu}") > 0.3,
    "few_letters": lambda texts, m: _share(texts, r"[\p{L}\p{M}\s]") < 0.5,
}


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    """Too few words, or more than a fifth of them in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def run_cascade(texts: pa.StringArray, measures: dict[str, np.ndarray], order: list[str], rules: dict[str, Rule] = RULES) -> np.ndarray:
    """Name of the first rule that rejects each text, or None."""
    verdict = np.full(len(texts), None, object)
    left = np.flatnonzero(~base_failed(measures))
    verdict[base_failed(measures)] = "base"
    for name in order:
        bad = rules[name](texts.take(pa.array(left)), {k: v[left] for k, v in measures.items()})
        verdict[left[bad]] = name
        left = left[~bad]
    return verdict


def best_order(documents: DataFrame, text: str = "text", rules: dict[str, Rule] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rules by estimated rejections per second, on about ``sample_rows`` texts chosen by hash."""
    ship_library(documents.sparkSession)
    total = documents.count()
    draw = F.pmod(F.xxhash64(text), F.lit(1_000_000)) < int(1_000_000 * min(1.0, sample_rows / max(1, total)))

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            texts = filled(part.column(text))
            measures = measure(texts)
            rows = []
            for name, rule in rules.items():
                began = time.perf_counter()
                rejected = int(rule(texts, measures).sum())
                rows.append({"rule": name, "rejected": rejected, "seconds": time.perf_counter() - began})
            yield pa.RecordBatch.from_pylist(rows)

    found = documents.select(text).where(draw).mapInArrow(estimate, "rule string, rejected long, seconds double")
    rate = {r.rule: r.rate for r in found.groupBy("rule").agg((F.sum("rejected") / (F.sum("seconds") + 1e-9)).alias("rate")).collect()}
    return sorted(rules, key=lambda name: -rate.get(name, 0.0))


def judge(documents: DataFrame, text: str = "text", key: str = "doc_id", rules: dict[str, Rule] = RULES) -> DataFrame:
    """Base measures of every whole text, ``base_failed``, ``kept``, and ``rejected_by``, the first rule
    against it (null if kept).

    Null and empty texts have no words and fail the base rules. Each row is
    judged by itself; other columns are not read.
    """
    order = best_order(documents, text, rules)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = filled(part.column(text))
        measures = measure(texts)
        verdict = run_cascade(texts, measures, order, rules)
        kept = pc.is_null(pa.array(verdict, pa.string()))
        columns = [part.column(key), *(pa.array(measures[m]) for m in MEASURES), pa.array(base_failed(measures)), kept, pa.array(verdict, pa.string())]
        return pa.RecordBatch.from_arrays(columns, [key, *MEASURES, "base_failed", "kept", "rejected_by"])

    kind = documents.schema[key].dataType.simpleString()
    longs = ", ".join(f"{m} long" for m in MEASURES)
    return map_text(documents.select(key, text), text, run, f"`{key}` {kind}, {longs}, base_failed boolean, kept boolean, rejected_by string")
