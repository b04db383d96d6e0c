"""Token ids of whole documents, cut into pieces that fit a training sequence."""
from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopreel.llm.hashing import text_blocks

END_OF_DOCUMENT = 1
DEFAULT_VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 1_000_000
WORDS_AT_ONCE = 200
TEXT_BYTES_AT_ONCE = 6_000_000
PUNCTUATION = ".,;:!?"
LETTER_AND_PUNCTUATION = rf"[^\PL\x{{130}}][{PUNCTUATION}]+$"  # lower-cased, U+0130 ends in a mark instead of a letter


def read_vocabulary(path: str | None = None) -> str:
    """The tokenizer's definition, read once where the job starts and sent along with the tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY), encoding="utf-8") as f:
        return f.read()


class WordTokenizer:
    """Encodes texts word by word and remembers the ids of words it has seen.

    It suits vocabularies that ignore case, drop white space and never join letters across it: the
    ids of a text are then the ids of its words in order. A text that names one of the vocabulary's special
    tokens is encoded as a whole. Ids are kept as little-endian 32-bit numbers.
    """

    _loaded: dict[int, WordTokenizer] = {}

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True  # single words are lower-cased first, which may create a name
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values() if t.special]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    @classmethod
    def of(cls, vocabulary: str) -> WordTokenizer:
        """One tokenizer per Python worker, so that its cache serves all tasks of the worker."""
        key = hash(vocabulary)
        if key not in cls._loaded:
            cls._loaded[key] = cls(vocabulary)
        return cls._loaded[key]

    def encode(self, text: bytes) -> bytes:
        """Ids of a text; the vocabulary is assumed to ignore case."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text. Every distinct word of the texts is looked up once."""
        whole = {i: self._encode_whole(t) for i, t in enumerate(texts) if any(name in t for name in self._special)}
        parts = pa.array([b"" if i in whole else t for i, t in enumerate(texts)], pa.string())
        words = pc.ascii_split_whitespace(pc.ascii_lower(parts))
        distinct = words.flatten().dictionary_encode()
        ids = self._ids_of(distinct.dictionary).take(distinct.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()
        del parts, words, distinct, ids
        pa.default_memory_pool().release_unused()  # the worker lives on while other stages need the memory
        return [whole.get(i, found) for i, found in enumerate(joined)]

    def _encode_whole(self, text: bytes) -> bytes:
        self._tokenizer.encode_special_tokens = False
        ids = self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        self._tokenizer.encode_special_tokens = True
        return np.array(ids, dtype="<u4").tobytes()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of words. Punctuation after a letter has ids of its own, so it is looked up apart from the word."""
        parted = pc.match_substring_regex(words, LETTER_AND_PUNCTUATION)
        stems = pc.if_else(parted, pc.ascii_rtrim(words, PUNCTUATION), words)
        tails = pc.replace_substring_regex(pc.if_else(parted, words, ""), f"(?s)^.*[^{PUNCTUATION}]", "")
        ids = self._look_up(pa.concat_arrays([stems, tails]))
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", ids.type))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Ids of words from the cache, which learns the new ones; a full cache keeps only words in use."""
        known = pc.index_in(words, value_set=self._words)
        new = words.filter(known.is_null()).unique()
        if len(self._words) + len(new) > CACHED_WORDS:
            used = known.drop_null().unique()
            self._words, self._ids = self._words.take(used), self._ids.take(used)
        if len(new):
            self._words = pa.concat_arrays([self._words, new])
            self._ids = pa.concat_arrays([self._ids, self._encode_words(new)])
        return self._ids.take(pc.index_in(words, value_set=self._words))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode many words as one text and cut its ids where the next word begins."""
        found = []
        for at in range(0, len(words), WORDS_AT_ONCE):
            texts = words[at:at + WORDS_AT_ONCE].to_pylist()
            encoding = self._tokenizer.encode(" ".join(texts), add_special_tokens=False)
            ids = np.array(encoding.ids, dtype="<u4").tobytes()
            starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
            first = np.array([begin for begin, _ in encoding.offsets], dtype=np.int64)
            cuts = (4 * np.searchsorted(first, starts)).tolist()
            found.append(pa.array([ids[begin:end] for begin, end in zip(cuts, cuts[1:])], pa.large_binary()))
        return pa.concat_arrays(found)


def token_pieces(docs: DataFrame, vocabulary: str, max_tokens: int = 4096, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every document, with an end mark, cut into pieces of at most ``max_tokens``.

    A NULL or empty text is its end mark alone. ``ids`` holds little-endian 32-bit numbers;
    ``start`` counts the document's ids before the piece. Repeated rows are each encoded.
    """
    step = 4 * max_tokens

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer.of(vocabulary)
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        for batch in batches:
            keys, texts = batch["doc_id"].to_numpy(), [(t or "").encode() for t in batch["text"]]
            for begin, last in text_blocks(texts, TEXT_BYTES_AT_ONCE):
                rows, size = [], 0
                for key, ids in zip(keys[begin:last], tokenizer.encode_all(texts[begin:last])):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), step)):
                        part = ids[at:at + step]
                        rows.append((key, k, at // 4, len(part) // 4, part))
                        size += len(part)
                    if size > 1 << 23:
                        yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(pieces, "doc_id long, piece int, start long, length long, ids binary"))
