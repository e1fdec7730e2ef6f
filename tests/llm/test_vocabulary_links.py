"""Aligned tokens of two tokenizers against whole-text encoding and plain counting."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import vocabulary_links
from ledgerline.llm.word_pieces import byte_symbols


@pytest.fixture(scope="module")
def tokenizers(vocabulary):
    first = Tokenizer.from_file(vocabulary)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    symbols = byte_symbols()

    def spell(piece):
        return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()

    def encode(text):
        """Ids and bytes of both tokenizers over the whole text."""
        a = first.encode(" " + text, add_special_tokens=False).ids
        b = second.encode(text)
        return [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in a], [(i, spell(second.id_to_piece(i))) for i in b]

    return encode


def plain_alignment(text, encode):
    """Groups and links by comparing the byte ranges of all tokens."""
    if not text:
        return [], []
    sides = []
    for tokens in encode(text):
        at, spans = 0, []
        for i, spelled in tokens:
            spans.append((i, at, at + len(spelled)))
            at += len(spelled)
        if b"".join(s for _, s in tokens) != (" " + text).encode():
            return [], []
        sides.append(spans)
    links = [(a, b) for a, s, e in sides[0] for b, t, f in sides[1] if s < f and t < e]
    ends = sorted({e for *_, e in sides[0]} & {e for *_, e in sides[1]})
    groups = [[[i for i, s, e in side if start < e <= end] for side in sides] for start, end in zip([0, *ends], ends)]
    return groups, links


@pytest.mark.parametrize("fan_in", [2, 32])
def test_links_match_plain_comparison(spark, odd_documents, tokenizers, monkeypatch, fan_in):
    monkeypatch.setattr(vocabulary_links, "FAN_IN", fan_in)
    rng = random.Random(1)
    words = ["the", "The", "unbelievable", "don't", "x2", "12345", "ñandú", "漢字", "▁", "<s>", "<|endoftext|>", "\n", "", "...", "áb"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(40)] + [" lead", "tail ", " ", "\n ", " ▁"]
    rows = [(r.doc_id, r.text[:400] if r.text else r.text) for r in odd_documents.collect()] + [(100 + i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"groups": F.lit(1), "run": F.lit(2)}).repartition(9)
    found = vocabulary_links.align_documents(df)
    plain = [(d, *plain_alignment(t, tokenizers)) for d, t in rows]
    counts = Counter(link for *_, links in plain for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter()
    for d, groups, links in plain:
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        want[d, *sizes, len(groups), len(links), text, sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)] += 1
    joined = found.documents.join(found.scores(), ["chunk", "place"], "left").na.fill(0, ["n_best", "count_sum"])
    assert Counter(tuple(r)[2:] for r in joined.collect()) == want
    assert {(r.a, r.b): (r.links, r.best) for r in found.pair_counts().collect()} == {k: (n, n == most[k[1]]) for k, n in counts.items()}


def test_no_documents_and_no_tokens(spark, odd_documents):
    for rows, n in ((odd_documents.where("false"), 0), (odd_documents.where("doc_id < 2"), 2)):
        found = vocabulary_links.align_documents(rows)
        assert found.documents.where("n_a = 0 AND groups = ''").count() == found.documents.count() == n
        assert found.scores().count() == found.pair_counts().count() == 0


def test_parts_are_aligned_in_bounded_memory(vocabulary):
    with open(vocabulary, encoding="utf-8") as definition, open(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary_links.PIECE_FILE), "rb") as model:
        encoders = vocabulary_links.Encoders(definition.read(), model.read())
    rng = random.Random(2)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(2, 9))) for _ in range(5000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(5000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})
    tracemalloc.start()
    try:
        found = sum(len(b) - b.column("place").null_count for b in vocabulary_links.aligned_parts(iter([batch]), "text", 0, encoders))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found == len(texts)
    assert peak < 80 << 20, peak >> 20
