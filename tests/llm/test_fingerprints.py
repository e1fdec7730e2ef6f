"""Lexicon fingerprints and the pairing of documents with the next one."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash

from ledgerline.llm import lexicon_fingerprints as lf
from ledgerline.llm.neighbours import map_with_next


def made_text(rng, words, first=0):
    """Words of an invented vocabulary of 5,000, from the given one on."""
    return " ".join(f"w{first + rng.randrange(5000)}" for _ in range(words))


def test_lexicon_holds_the_terms_of_the_band(spark, odd_documents, monkeypatch):
    rng = random.Random(1)
    texts = [r.text for r in odd_documents.collect()] + [f"The, {made_text(rng, 40, i % 3 * 100)}. (THE)" for i in range(300)]
    monkeypatch.setattr(lf, "LEXICON_TERMS", 3000)
    found = lf.learn_lexicon(spark.createDataFrame([(t,) for t in texts], "text string").repartition(7))
    counts = Counter(w for t in texts for w in {w.strip(lf._MARKS) for w in (t or "").lower().split()} if w)
    rarest = max(2, sum(counts.values()) / 3000)
    want = {xxhash.xxh64_intdigest(w) for w, n in counts.items() if rarest <= n <= 0.2 * len(texts)}
    assert set(found.tolist()) == want and len(want) <= 3000 and (np.diff(found.astype(object)) > 0).all()
    assert len(lf.learn_lexicon(odd_documents.where("false"))) == 0


def test_likeness_follows_the_share_of_common_terms():
    rng = random.Random(2)
    lexicon = np.sort(np.array([xxhash.xxh64_intdigest(f"w{i}") for i in range(10_000)], np.uint64))
    for words in (30, 300, 3000):
        errors, unlike = [], []
        for _ in range(40):
            a = made_text(rng, words).split()
            b = a[: words * 3 // 4] + made_text(rng, words // 4, 5000).split()
            other = made_text(rng, words, 5000)
            one, two, three = lf.fingerprint_texts(pa.array([" ".join(a), " ".join(b), other]), lexicon)
            errors.append(lf.likeness(one, two) - len({*a} & {*b}) / len({*a} | {*b}))
            unlike.append(lf.likeness(one, three))
            assert lf.likeness(one, one) == 1 and lf.likeness(one, two) == lf.likeness(two, one)
        assert abs(np.mean(errors)) < 0.08 and np.mean(unlike) < 0.05


def test_order_and_marks_do_not_change_a_fingerprint(spark, odd_documents):
    lexicon = np.sort(np.array([xxhash.xxh64_intdigest(w) for w in ("same", "text")], np.uint64))
    same = lf.fingerprint_texts(pa.array(["same text unknown", "Text, SAME other", "unknown words", "Words: unknown", "!!", "??", None, ""]), lexicon)
    assert same[0] == same[1] and same[2] == same[3] and same[4] != same[5] and same[6] == same[7] and len(set(same)) == 5
    found = lf.fingerprints(odd_documents, lexicon).collect()
    assert len(found) == odd_documents.count()
    assert lf.fingerprints(odd_documents.where("false"), lexicon).count() == 0


def test_each_document_meets_the_next(spark, odd_documents):
    def join(rows):
        texts = [t or "" for t in rows.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([rows.column(0).slice(0, len(texts) - 1), pa.array([a[:9] + ">" + b[:9] for a, b in zip(texts, texts[1:])])], ["doc_id", "both"])

    rng = random.Random(3)
    rows = [(i * 7 % 1009, f"t{i * 7 % 1009}") for i in range(1009)]
    for n in (1, 2, 1009):
        docs = spark.createDataFrame(rng.sample(rows, n), "doc_id long, text string").repartition(5)
        ids = sorted(r.doc_id for r in docs.collect())
        found = map_with_next(docs, join, "doc_id long, both string").collect()
        assert sorted(map(tuple, found)) == [(a, f"t{a}>t{b}") for a, b in zip(ids, ids[1:] + ids[:1])]
    found = map_with_next(odd_documents, join, "doc_id long, both string").collect()
    assert Counter(r.doc_id for r in found) == Counter(r.doc_id for r in odd_documents.collect())
    assert {r.doc_id: r.both for r in found}[None] == "no id>"
    assert map_with_next(odd_documents.where("false"), join, "doc_id long, both string").count() == 0
