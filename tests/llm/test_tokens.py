"""Token ids, counts, packing and files against the tokenizers themselves."""

from __future__ import annotations

import json
import math
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpus import rows
from tillroll.llm import packing, token_counts
from tillroll.llm.storage import read_table
from tillroll.llm.tokens import _WordIds, encoder, forget_words, tokenizer_path


@pytest.fixture(scope="module")
def ids():
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows()}


@pytest.mark.parametrize("text", ["", "İI ΑΣ Σ", "<|ENDOFTEXT|> a<|endoftext|>b", "é x y\x1cz", "it's 42nd"])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(text, name):
    path = tokenizer_path(name)
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(path)(text.encode()), "<u4").tolist() == expected


def test_words_share_the_ids_of_their_lower_case_form():
    path = tokenizer_path("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        words = _WordIds(Tokenizer.from_file(path), json.load(file))
    assert words[b"Hats,"] == words[b"HATS"] + words[b","]
    assert {b"hats", b","} <= words.keys()


def test_forgotten_words_are_encoded_again():
    path = tokenizer_path("word_bpe_49k.json")
    before = encoder(path)(b"some words, some more")
    forget_words()
    assert encoder(path)(b"some words, some more") == before


def test_packing_places_every_token_once(spark, corpus_folder, ids):
    found = packing.packed_pieces(spark, corpus_folder).orderBy("sequence_id", "offset").collect()
    filled, done = {}, dict.fromkeys(ids, 0)
    for r in found:
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        piece = np.array((ids[r.doc_id] + [2])[r.start:r.start + r.length], "<u4")
        assert zlib.crc32(piece.tobytes()) == r.ids_crc32
        done[r.doc_id] += r.length
    assert done == {k: len(x) + 1 for k, x in ids.items()}
    assert max(filled.values()) <= 4096


def test_histogram_packing_is_tight():
    rng = np.random.default_rng(2)
    counts = dict(zip(*map(np.ndarray.tolist, np.unique(rng.integers(1, 4097, 50_000), return_counts=True))))
    places = packing.pack_histogram(counts, 4096)
    total = sum(k * n for k, n in counts.items())
    assert total / 4096 / (max(p[2] for p in places) + 1) > 0.97


def test_counts_equal_a_unigram_tokenizer(spark, corpus_folder):
    vocabulary = token_counts.scored_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(score for _, score in vocabulary)
    octets = [(f"<0x{i:02X}>", low) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", low), *octets, *vocabulary], 0, True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    found = {r.doc_id: r.n_tokens for r in token_counts.document_tokens(spark, corpus_folder).collect()}
    assert found == {r[0]: len(tokenizer.encode(r[1] or "").ids) for r in rows()}


def test_a_unigram_file_keeps_its_scores():
    own = [("a", -1.5), ("b", -2.25), ("ab", -2.5)]
    assert token_counts.with_probabilities(own) == own
    merged = token_counts.with_probabilities([("ab", 0.0), ("a", -1.0), ("b", -2.0)])
    assert [x for x, _ in merged] == ["ab", "a", "b"] and merged[0][1] == -math.log(2)


def test_words_count_alike_beyond_the_cache(monkeypatch):
    monkeypatch.setattr(token_counts, "WORDS_KEPT", 2)
    counts = token_counts.WordCounts([("\u2581", -3.0), ("a", -1.0), ("aa", -1.5)])
    assert [counts[x] for x in ("a", "aa", "aaa", "a", "a" * 200)] == [2, 2, 3, 2, 101]
    assert len(counts) <= 2 and "a" * 200 not in counts


def test_workers_return_the_memory_of_large_batches(spark, corpus_folder):
    def held(batches):
        size = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
        for _ in batches:
            before = size()
            for megabytes in (12, 24, 12):  # freed at once
                np.ones(megabytes * 125_000)
            small = [np.ones(megabytes * 125_000) for megabytes in (10, 10, 10)]
            keeper = bytearray(100_000)  # lies behind them and stays
            del small
            yield pa.RecordBatch.from_pydict({"pool": [pa.default_memory_pool().backend_name], "held": [size() - before], "kept": [len(keeper)]})

    read_table(spark, corpus_folder, "documents")
    row = spark.range(1, numPartitions=1).mapInArrow(held, "pool string, held long, kept long").first()
    assert row.pool == "system" and row.held < 10_000_000
