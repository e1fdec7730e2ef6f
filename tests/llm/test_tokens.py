"""Encoding, decoding and token archives against the tokenizers library."""

import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import bpe_lexicon, token_archive
from ledgerline.llm.word_pieces import vocabulary_json


def expected(vocabulary, rows):
    library = Tokenizer.from_file(vocabulary)
    return [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids) for r in rows]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_encoding_matches_the_library_and_decodes_back(odd_documents, vocabulary):
    found = bpe_lexicon.encode_documents(odd_documents, min_share=0.01, vocabulary=vocabulary).collect()
    library = Tokenizer.from_file(vocabulary)
    want = Counter((k, packed(ids), library.decode(ids, skip_special_tokens=False)) for k, ids in expected(vocabulary, odd_documents.collect()))
    assert Counter((r.doc_id, bytes(r.ids), r.decoded) for r in found) == want


def test_lexicon_finds_its_words_and_no_others(vocabulary):
    words = [" the", " then", " they", "a", "bother", "other", " mother"]
    ids = bpe_lexicon.Merger(vocabulary_json(vocabulary)).encode(pa.array(words)).to_pylist()
    lexicon = bpe_lexicon.Lexicon(bpe_lexicon.compile_lexicon([w.encode() for w in words], ids))
    place = lexicon.find(pa.array([*words, "", " th", " thens", "b"]).cast(pa.binary()))
    assert [lexicon.lists()[int(p)].as_py() for p in place[:7]] == ids
    assert (place[7:] == -1).all()
    assert len(lexicon.final) < sum(map(len, words))  # suffixes are shared


def test_archive_gives_back_all_ids_in_key_order(spark, odd_documents, vocabulary, tmp_path):
    token_archive.write_archive(odd_documents, str(tmp_path / "archive"), vocabulary=vocabulary)
    found = token_archive.read_archive(spark, str(tmp_path / "archive")).orderBy("start").collect()
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == Counter((k, packed([*ids, 0])) for k, ids in expected(vocabulary, odd_documents.collect()))
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    keys = [r.doc_id for r in found]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))


def test_whole_texts_are_encoded_as_by_the_library(vocabulary):
    encoder, library = token_archive.TextEncoder(vocabulary_json(vocabulary)), Tokenizer.from_file(vocabulary)
    for text in ("a" + " " * 1_000_000 + "b", "ab" * 100_000, "x<|endoftext|> y", "\u3000\u200b\x85 ٣४ ǅ\u0301'LL's"):
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    spaces = ["", " ", "\n", "\t", "\x0b", "\x85", "\xa0", "\u2003", "\u3000", "  ", " \n", "\n ", "\u3000\x85", "\x1f "]
    texts = [*spaces, *(f"a{s}b" for s in spaces), *(f"a.{s}" for s in spaces), *(f"{s}12" for s in spaces)]
    assert [ids.tolist() for ids in encoder.encode_all(pa.array(texts))] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_archive_and_encoding_of_no_documents(spark, odd_documents, vocabulary, tmp_path):
    token_archive.write_archive(odd_documents.where("false"), str(tmp_path / "archive"), vocabulary=vocabulary)
    assert token_archive.read_archive(spark, str(tmp_path / "archive")).count() == 0
    assert bpe_lexicon.encode_documents(odd_documents.where("false"), vocabulary=vocabulary).count() == 0


@pytest.mark.parametrize("limit", [4, 5, 18])
def test_code_lengths_are_complete_limited_and_near_the_entropy(limit):
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144])
    lengths = token_archive.code_lengths(counts, limit)
    assert lengths.max() <= limit and (2.0 ** -lengths).sum() == 1
    share = counts / counts.sum()
    assert (share * lengths).sum() < -(share * np.log2(share)).sum() + 1
