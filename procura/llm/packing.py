"""Pack tokenized documents into training sequences without crossing documents.

Each document's tokens are split into pieces whose lengths are powers of two,
the longest first, and none above the sequence length: 9,000 tokens become
4096 + 4096 + 512 + 256 + 32 + 8.  Every piece is a sequence of its own, so
no sequence needs padding or mixes documents.  Batches are made of equal
lengths; ``grouped_by_length`` puts them side by side.

A document is cut in the task that reads it, and nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
#: Words whose tokens a worker remembers.
REMEMBERED_WORDS = 300_000
#: Documents that a task tokenizes at once.
DOCUMENTS_AT_ONCE = 1000
#: Pieces that a task hands over at once.
PIECES_AT_ONCE = 4096


def binary_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """Powers of two that add up to ``tokens``, in falling order, none above ``longest``."""
    whole, rest = divmod(tokens, longest)
    return [longest] * whole + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


class WordEncoder:
    """Token ids of texts, with each distinct word tokenized once.

    The vocabulary's tokens never span white space, and a run of Latin letters
    is apart from the punctuation behind it.  So the ids of a text are those of
    its words in order.  Words with other characters, which the tokenizer may
    compose or split, are left to it whole.  A worker remembers words between
    batches.
    """

    PUNCTUATION = ".,;:!?|%$#&*"
    #: Latin letters and signs that stay one character each when composed and in lower case.
    LATIN = re.compile(r"[!-\u012f\u0132-\u017f]*")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words; runs of letters are tokenized many at a time."""
        others = [w for w in words if not w.isalpha() or not self.LATIN.fullmatch(w)]
        letters = list(words.difference(others))
        for at in range(0, len(letters), 256):
            some = letters[at : at + 256]
            encoded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            ids, owner = np.array(encoded.ids, "<u4"), np.array(encoded.word_ids)
            if owner[-1] != len(some) - 1:  # a letter that the tokenizer takes for something else
                others += some
                continue
            stops = np.searchsorted(owner, np.arange(len(some)), side="right").tolist()
            for word, start, stop in zip(some, [0, *stops], stops):
                self.known[word] = ids[start:stop].tobytes()
        encoded = self.tokenizer.encode_batch(others, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))

    def _parts(self, word: str) -> tuple[str, str]:
        """A word in lower case, and the punctuation behind it."""
        if not self.LATIN.fullmatch(word) or "<|" in word:
            return word, ""
        word = word.lower()
        core = word.rstrip(self.PUNCTUATION)
        return (core, word[len(core) :]) if core and core[-1].isalnum() else (word, "")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids end."""
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        words = split.flatten().dictionary_encode()
        parts = [self._parts(w) for w in words.dictionary.to_pylist()]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        self._learn({p for pair in parts for p in pair if p not in self.known})
        known = self.known
        ids = [known[core] + known[end] if end else known[core] for core, end in parts]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, pool = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(ids), "<u4")
        order = words.indices.to_numpy(zero_copy_only=False)
        counts = lengths[order]
        stops = np.concatenate(([0], np.cumsum(counts)))
        tokens = pool[np.repeat(starts[order] - stops[:-1], counts) + np.arange(stops[-1])]
        text_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        return tokens, stops[np.cumsum(text_words)]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    """The worker's encoder, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def _cut(path: str, longest: int):
    """A function that turns batches of documents into batches of pieces."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, DOCUMENTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, DOCUMENTS_AT_ONCE)):
            tokens, stops = _encoder(path).encode(batch.column("text"))
            tokens = np.insert(tokens, stops, END_OF_DOCUMENT)
            sizes = np.diff(stops, prepend=0) + 1
            cuts = [binary_lengths(n, longest) for n in sizes.tolist()]
            lengths = np.array([n for cut in cuts for n in cut], np.int64)
            owner = np.repeat(np.arange(len(cuts)), [len(cut) for cut in cuts])
            ends = np.cumsum(lengths)
            starts = ends - lengths - (np.cumsum(sizes) - sizes)[owner]
            for at in range(0, len(owner), PIECES_AT_ONCE):
                part = slice(at, at + PIECES_AT_ONCE)
                first = int(ends[at] - lengths[at])
                places = np.concatenate(([0], ends[part] - first)).astype(np.int32) * 4
                data = pa.py_buffer(tokens[first : int(ends[part][-1])].astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(owner[part])).cast(pa.int64()),
                        pa.array(starts[part]),
                        pa.array(lengths[part]),
                        pa.array(sizes[owner[part]]),
                        pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), data]),
                    ],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"],
                )

    return pieces


def pack_documents(docs: DataFrame, vocabulary: str | None = None, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of the documents' tokens, one piece of one document each.

    Returns ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``doc_tokens``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset``, which is always 0.
    ``vocabulary`` is a tokenizer file that every executor can read; by
    default one in the folder that ``TOKENIZER_DIR`` names.  A null or empty
    text gives one sequence that holds only the end of the document.
    Repeated rows are packed as often as they come.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(path, longest), SCHEMA)
    return pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def grouped_by_length(sequences: DataFrame) -> DataFrame:
    """The same sequences with equal lengths side by side, ready for even batches.

    Spark spreads a length that has many sequences over several tasks.
    """
    return sequences.hint("rebalance", "length").sortWithinPartitions("length", "sequence_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of every document in ``folder``, with a checksum in place of their tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return pack_documents(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
