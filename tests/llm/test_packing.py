import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopreel.llm.packing import crossover, evolve, first_packing, pack_documents, pack_pieces, packed_tokens
from shopreel.llm.tokens import WordTokenizer, read_vocabulary

TEXTS = [None, "", " \n", "Hello, World! it's 12 o'clock", "<|endoftext|> is a mark", "Not <|ENDOFTEXT|>, but a<|endoftext|>b", "É ́x Σας ΑΣ İ\x85b c", "wide space",
         "It's!? É, ß. x… …. a.b, ,, a' a1. ´. ² ²., 漢字。漢. 😀! İ. ŉ, é́.", "w " * 9000, "long" * 20_000, "again", "again"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def plain_ids(vocabulary, text):
    return [*Tokenizer.from_str(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]


def check_sequences(rows, capacity):
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_documents_come_back_whole(documents, vocabulary):
    docs = documents(list(enumerate(TEXTS)))
    placed = pack_documents(docs, vocabulary)
    rows = placed.collect()
    check_sequences(rows, 4096)
    tokens = {(r.doc_id, r.piece): np.frombuffer(r.ids, "<u4").tolist() for r in packed_tokens(docs, placed, vocabulary).collect()}
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = plain_ids(vocabulary, text)
        assert [r.length for r in mine[:-1]] == [4096] * (len(mine) - 1)
        assert [r.start for r in mine] == [4096 * k for k in range(len(mine))]
        assert sum((tokens[i, r.piece] for r in mine), []) == ids
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:r.start + r.length], "<u4").tobytes())


def test_packing_is_tight_over_many_cells_and_repeats_exactly(spark):
    rng = np.random.default_rng(5)
    sizes = np.minimum(rng.lognormal(6.3, 1.0, 3000).astype(int) + 1, 4096).tolist()
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    rows = pack_pieces(pieces, cell_pieces=300).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == sorted(enumerate(sizes))
    assert check_sequences(rows, 4096) <= 1.005 * sum(sizes) / 4096 + 1
    assert sorted(pack_pieces(pieces.repartition(7), cell_pieces=300).collect()) == sorted(rows)


def test_pieces_that_fill_no_sequence_are_packed_too(spark):
    sizes = [2100] * 120 + [1996] * 30
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    rows = pack_pieces(pieces, cell_pieces=20).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(sizes))
    assert check_sequences(rows, 4096) == 120


def test_evolution_improves_on_best_fit():
    # Triples that fill a sequence exactly are hard for best fit alone.
    rng = np.random.default_rng(3)
    a, b = rng.integers(260, 400, 60), rng.integers(260, 400, 60)
    sizes = np.sort(np.concatenate([a, b, 1000 - a - b]))[::-1]
    start = len(np.unique(first_packing(sizes, 1000, 0.0, np.random.default_rng(0))))
    found = evolve(sizes, [], 1000, 400, seed=1)
    assert np.bincount(found, sizes).max() <= 1000
    assert 60 <= len(np.unique(found)) < start


def test_crossover_places_every_piece_once():
    rng = np.random.default_rng(2)
    sizes = np.sort(rng.integers(1, 900, 500))[::-1]
    parents = [first_packing(sizes, 1000, j, rng) for j in (0.0, 0.5)]
    for _ in range(20):
        child = crossover(sizes, *parents, 1000, rng)
        fill = np.bincount(child, sizes)
        assert len(child) == 500 and fill.min() > 0 and fill.max() <= 1000


def test_empty_equal_and_impossible_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, length long")
    assert pack_pieces(empty).count() == 0
    same = spark.createDataFrame([(None, 2048)] * 5, "doc_id long, length long")
    assert check_sequences(pack_pieces(same).collect(), 4096) == 3
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(1, 5000)], "doc_id long, length long"))


def test_cache_overflow_keeps_ids_right(vocabulary, monkeypatch):
    monkeypatch.setattr("shopreel.llm.tokens.CACHED_WORDS", 3)
    tokenizer = WordTokenizer(vocabulary)
    for text in ("a b c d e", "f g", "a f b g h"):
        assert tokenizer.encode(text.encode()) == np.array(plain_ids(vocabulary, text)[:-1], "<u4").tobytes()


def test_texts_encoded_together_look_up_each_distinct_word_once(vocabulary):
    tokenizer = WordTokenizer(vocabulary)
    looked_up = []
    encode_words = tokenizer._encode_words
    tokenizer._encode_words = lambda words: looked_up.extend(words.to_pylist()) or encode_words(words)
    texts = [t or "" for t in TEXTS]
    ids = [np.array(plain_ids(vocabulary, t)[:-1], "<u4").tobytes() for t in texts]
    assert tokenizer.encode_all([t.encode() for t in texts]) == ids
    assert len(looked_up) == len(set(looked_up)) > 0
    looked_up.clear()
    assert tokenizer.encode_all([t.encode() for t in reversed(texts)]) == ids[::-1]
    assert not looked_up
