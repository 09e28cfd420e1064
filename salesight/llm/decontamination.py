"""Search for benchmark passages in training documents by winnowing.

Of every few neighbouring word runs, the one with the smallest hash is kept as a
fingerprint. Two texts that share ``window`` words thus share a fingerprint, though only a
fraction of all runs is compared. Each hit is then extended word by word, so the result is
exact: it holds every shared window and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged
from salesight.llm.words import WordCodes, gram_codes, plain_words

#: Fingerprints are looked up in a bitmap of this many bits before they are joined. Its
#: size is fixed: with more benchmark texts it lets more candidates through, never fewer.
FILTER_BITS = 1 << 23
PRINT_SCHEMA = "code long, pos long, length int, before binary, after binary"
_PRINTS_ARROW = pa.list_(pa.struct([("code", pa.int64()), ("pos", pa.int64()), ("length", pa.int32()),
                                    ("before", pa.binary()), ("after", pa.binary())]))


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest code in each run of ``span`` codes, the last one on ties."""
    if len(grams) < span:
        return np.empty(0, np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams[::-1], span)
    return np.unique(len(grams) - 1 - (np.arange(len(runs)) + runs.argmin(axis=1)))


class Fingerprints:
    """Fingerprints of texts for a window of so many words.

    ``lengths`` holds the window, or for benchmark texts below it their number of words:
    those are compared whole, with all word runs of their length.
    """

    def __init__(self, window: int, gram: int):
        self.window, self.gram = window, gram
        self.codes = WordCodes()

    def of(self, words: list[bytes], edge: int, lengths: list[int], wanted: np.ndarray | None = None) -> list[tuple]:
        """Rows of ``PRINT_SCHEMA``; ``edge`` stands for the words beyond either end."""
        codes = self.codes.of(words)
        reach = self.window - self.gram
        out = []
        for length in lengths:
            grams = gram_codes(codes, self.gram if length == self.window else length) ^ np.uint64(length)
            places = winnow(grams, reach + 1) if length == self.window else np.arange(len(grams))
            found = grams[places]
            if wanted is not None:
                bits = found % np.uint64(FILTER_BITS)
                hit = wanted[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1
                places, found = places[hit], found[hit]
            if not len(places):
                continue
            around = reach if length == self.window else 0
            padded = np.concatenate([np.full(around, edge, np.uint64), codes, np.full(around, edge, np.uint64)])
            size = self.gram if length == self.window else length
            for place, code in zip(places.tolist(), found.astype(np.int64).tolist()):
                # Nearest word first on both sides.
                before = padded[place:place + around][::-1].tobytes()
                after = padded[place + around + size:place + 2 * around + size].tobytes()
                out.append((code, place, length, before, after))
        return out


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5) -> DataFrame:
    """Words of each document that lie in a passage of ``window`` words of a benchmark text.

    A benchmark text with fewer words, but not none, is one passage. Words are lower-cased
    runs of letters and digits. Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    shared passage) and ``items`` (sorted ids of the benchmark texts), one row per input
    row; other columns are ignored. Null texts have no words; a null ``item_id`` counts its
    words but is not listed.
    """
    spark = docs.sparkSession

    def item_prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prints = Fingerprints(window, gram)
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"]):
                words = plain_words(text)
                if words:
                    rows += [(item, *row) for row in prints.of(words, 1, [min(len(words), window)])]
            yield pd.DataFrame(rows, columns=["item_id", "code", "pos", "length", "before", "after"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").mapInPandas(
        item_prints, f"item_id string, {PRINT_SCHEMA}")
    items = staged(items.drop("pos").distinct(), "benchmark-prints")
    lengths = [row.length for row in items.select("length").distinct().collect()]
    bit = F.pmod(F.col("code"), F.lit(FILTER_BITS))  # FILTER_BITS is a power of two, so signed codes fall on the same bits
    bits = items.select(bit.cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy(np.int64)
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    np.bitwise_or.at(wanted, bits >> 3, np.left_shift(1, bits & 7).astype(np.uint8))
    shared = spark.sparkContext.broadcast(wanted)

    def document_prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(window, gram)
        for batch in batches:
            counts, found = [], []
            for text in batch.column("text"):
                words = plain_words(text.as_py())
                counts.append(len(words))
                found.append(prints.of(words, 0, lengths, shared.value))
            found = [[dict(zip(("code", "pos", "length", "before", "after"), row)) for row in rows] for rows in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, _PRINTS_ARROW)],
                names=["doc_id", "n_words", "prints"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        document_prints, f"doc_id long, n_words long, prints array<struct<{PRINT_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
    # Numbered once written, so that rows with the same doc_id stay apart.
    found = staged(found.withColumn("row", F.monotonically_increasing_id()), "document-prints")

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            left = _common(batch["before"], batch["item_before"])
            right = _common(batch["after"], batch["item_after"])
            size = np.where(batch["length"] == window, gram, batch["length"])
            out = pd.DataFrame({"row": batch["row"], "item_id": batch["item_id"],
                                "first": batch["pos"] - left, "end": batch["pos"] + size + right})
            yield out[(out["end"] - out["first"]).to_numpy() >= batch["length"].to_numpy()]

    hits = found.select("row", F.explode("prints").alias("p")).select("row", "p.*")
    hits = hits.join(items.select("item_id", "code", "length", F.col("before").alias("item_before"),
                                  F.col("after").alias("item_after")), ["code", "length"])
    hits = hits.mapInPandas(extend, "row long, item_id string, first long, end long")
    leaks = hits.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "end"))).alias("spans"),
                                    F.sort_array(F.collect_set("item_id")).alias("items"))
    return found.select("row", "doc_id", "n_words").join(leaks, "row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _common(ours: pd.Series, theirs: pd.Series) -> np.ndarray:
    """How many words, from the nearest on, are equal in both contexts of each row."""
    if not len(ours):
        return np.zeros(0, np.int64)
    out = np.zeros(len(ours), np.int64)
    sized = np.array([len(x) > 0 for x in ours])
    if sized.any():
        a, b = (np.frombuffer(b"".join(x[sized]), np.uint64).reshape(sized.sum(), -1) for x in (ours, theirs))
        out[sized] = np.logical_and.accumulate(a == b, axis=1).sum(axis=1)
    return out


def _covered():
    """Words inside the union of the sorted ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate("spans", start, lambda seen, span: F.struct(
        (seen.n + F.greatest(span.end - F.greatest(span.first, seen.end), F.lit(0))).alias("n"),
        F.greatest(seen.end, span.end).alias("end")), lambda seen: seen.n)


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that share a passage with a benchmark text.

    Columns stay as they are. Each row is judged by its own text, also where rows share a
    ``doc_id`` or have none.
    """
    row_key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(row_key.alias("doc_id"), "text"), benchmark)
    leaks = leaks.where("n_hit > 0").select(F.col("doc_id").alias("leaked")).distinct()
    # Aliases tell the documents' columns from one of the same name here.
    return docs.alias("d").join(leaks.alias("l"), F.xxhash64("d.doc_id", "d.text") == F.col("l.leaked"), "left_anti")
