"""Token ids in Simple-8b words, written in document order.

A 64-bit word holds a 4-bit selector and as many ids as fit in 60 bits at one width:
60 of 1 bit, 4 of 15 bits, and so on. Rare large ids would widen all their neighbours,
so a block may replace ids from a limit on by a marker and list them apart. Word
boundaries depend on selectors alone, so numpy decodes all words of a selector at once.

A token table is a folder of Parquet files. Each row is a block of whole documents with
its offset in its shard; shard numbers follow the order of ``doc_id``.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Ids per word and their width in bits, by selector.
LAYOUTS = [(240, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
           (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60)]
COUNTS = np.array([count for count, _ in LAYOUTS])
ESCAPE_WIDTHS = (10, 12, 15, 20, 30)
#: A block closes after the document that brings it to so many ids.
BLOCK_IDS = 1 << 16

BLOCK_SCHEMA = ("shard int, block int, first_id long, n_ids long, doc_ids array<long>, "
                "lengths array<long>, escape_width int, words binary, escapes binary")


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Simple-8b words of 32-bit ``ids``, the escaped ids in order, and the escape width."""
    ids = ids.astype(np.uint64)
    # Bytes per id at a width, plus four for each id it cannot hold.
    cost = {w: len(ids) * 8 / (60 // w) + 4 * np.count_nonzero(ids >= (1 << w) - 1) for w in ESCAPE_WIDTHS}
    width = min(cost, key=cost.get)
    marker = np.uint64((1 << width) - 1)
    escaped = ids >= marker
    symbols = np.concatenate([np.where(escaped, marker, ids), np.zeros(COUNTS.max(), np.uint64)])

    # For every position, the selector that packs the most ids from there on.
    n = len(ids)
    places = np.arange(n, dtype=np.int32)
    choice = np.full(n, len(LAYOUTS) - 1, np.int8)
    narrow = symbols[:n].astype(np.uint32)
    for selector in range(len(LAYOUTS) - 2, -1, -1):
        count, bits = LAYOUTS[selector]
        too_wide = narrow >= (1 << bits)
        if n - np.count_nonzero(too_wide) < min(count, n):
            break  # nor can any smaller width fill a word
        stops = np.where(too_wide, places, np.int32(n + COUNTS.max()))
        reach = np.minimum.accumulate(stops[::-1])[::-1] - places
        choice[reach >= count] = selector
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        if bits:
            rows = selectors == selector
            values = symbols[starts[rows][:, None] + np.arange(count)]
            words[rows] |= np.bitwise_or.reduce(values << _shifts(count, bits), axis=1)
    return words, ids[escaped].astype(np.uint32), width


def unpack(words: np.ndarray, n: int, escapes: np.ndarray, width: int) -> np.ndarray:
    """The ``n`` ids that ``pack`` turned into ``words``."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors):
        count, bits = LAYOUTS[selector]
        if bits:
            rows = selectors == selector
            out[starts[rows][:, None] + np.arange(count)] = (
                words[rows][:, None] >> _shifts(count, bits)) & np.uint64((1 << bits) - 1)
    out = out[:n].astype(np.uint32)
    out[out == (1 << width) - 1] = escapes
    return out


def _shifts(count: int, bits: int) -> np.ndarray:
    return np.arange(count, dtype=np.uint64) * np.uint64(bits)


class Encoder(dict):
    """Token ids of texts, remembering the ids of the first ``limit`` different words.

    Usable for tokenizers that never join characters across a space or a line feed.
    Where a tokenizer folds case and splits letters from punctuation, as the probes show,
    a new Latin word goes to its model in lower case, which spares most of the work.
    Only ASCII punctuation may follow it: a combining mark belongs to the letter before it.
    """

    _LATIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-^`{-~]*)")
    _PROBES = ("Word", "THE!!", "für.", "CAÑÓN,", "ß###", "naïveté")

    def __init__(self, tokenizer_file: str, limit: int = 500_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.limit = limit
        # How byte-level models spell the bytes of non-ASCII letters.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.folds = True
        self.folds = all(self[probe] == self._encoded(probe) for probe in self._PROBES)
        self.clear()

    def _encoded(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        latin = self.folds and self._LATIN.fullmatch(word)
        if not latin:
            ids = self._encoded(word)
        elif (letters := latin[1].lower()) == word:
            tokens = self.tokenizer.model.tokenize(word.translate(self.spelling))
            ids = array("I", [token.id for token in tokens]).tobytes()
        else:
            ids = self[letters] + (self[latin[2]] if latin[2] else b"")
        if len(self) < self.limit and len(word) < 100:
            self[word] = ids
        return ids

    def ids(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))), "<u4")


@functools.cache
def _encoder(tokenizer_file: str) -> Encoder:
    """One encoder per worker process, so that later tasks profit from its memory."""
    return Encoder(tokenizer_file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` and write a token table to the new folder ``path``.

    Documents follow each other by ``doc_id`` (null first; rows with equal ids by their
    text's hash), each closed by ``end_id``. A null text is empty. Other columns are
    ignored. An empty table writes no block. Every machine needs ``tokenizer_file``.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(tokenizer_file), np.array([end_id], "<u4")
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list = []
        parts: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            words, escapes, width = pack(ids)
            row = {"shard": shard, "block": block, "first_id": first, "n_ids": len(ids),
                   "doc_ids": doc_ids, "lengths": [len(p) for p in parts], "escape_width": width,
                   "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u4").tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                parts.append(np.concatenate([encoder.ids(text.as_py()), end]))
                held += len(parts[-1])
                if held >= BLOCK_IDS:
                    yield close()
                    doc_ids, parts, block, first, held = [], [], block + 1, first + held, 0
        if parts:
            yield close()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    texts = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    texts.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("escape_width", pa.int32()),
    ("words", pa.binary()), ("escapes", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the end id) and ``ids`` (little-endian 32-bit, as binary)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per shard, so the running total is small however many ids there are.
    sums = blocks.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    base = (F.sum("shard_ids").over(Window.orderBy("shard")) - F.col("shard_ids")).alias("shard_start")
    blocks = blocks.join(sums.select("shard", base), "shard")
    blocks = blocks.select((F.col("shard_start") + F.col("first_id")).alias("start"), "n_ids",
                           "doc_ids", "lengths", "escape_width", "words", "escapes")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, n, doc_ids, lengths, width, words, escapes = (c[row].as_py() for c in batch.columns)
                ids = unpack(np.frombuffer(words, "<u8"), n, np.frombuffer(escapes, "<u4"), width)
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(start + starts), pa.array(lengths, pa.int64()),
                     pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
