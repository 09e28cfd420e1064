"""Removal of long byte strings that occurred earlier in the corpus.

A suffix array finds every repeat, but one array of a whole corpus fits no machine. So the
text is dealt out by content: each ``length``-byte string belongs to the smallest hash of
the short grams inside it. Equal strings have equal smallest hashes and meet in one shard,
whatever surrounds them. Neighbouring strings mostly share theirs and travel as one stretch.

1. Stretches are compared by digest. All but the first copy of a stretch are repeats.
2. Stretches whose gram occurs in different surroundings may overlap in part. Only their
   text goes to the shards, whose suffix arrays are built by induced sorting.
   Where one gram has more text than a shard holds, its ``length``-byte strings are dealt
   out again, each by its own hash, and compared like stretches.
3. The repeats of each document are united and cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged
from salesight.llm.suffix_array import common_prefixes, suffix_array
from salesight.llm.words import mixed

#: Bytes of a gram; a power of two below the length of the repeats sought.
GRAM = 32
#: Documents are cut into stretches together, up to about this many bytes at a time.
SLAB = 1 << 20
#: Bytes of one suffix array; grams that fit go together.
SHARD = 1 << 22
STRETCH = np.dtype([("gram", "<u8"), ("digest", "<u8"), ("doc", "<i8"), ("version", "<i4"),
                    ("start", "<i4"), ("end", "<i4")])
SPAN_SCHEMA = "doc long, version int, start int, end int, gram long"


def stretches(texts: list[bytes], length: int) -> list[tuple[int, int, int, int]]:
    """Runs of ``length``-byte strings with the same smallest gram hash.

    Each is (text, start, end, hash), where ``end`` is that of the last string. A text
    shorter than ``length`` has none.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < length:
        return []
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    hashes = joined.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < GRAM:
        hashes = mixed(hashes[:-size]) + hashes[size:]
        size *= 2
    grams = mixed(hashes)
    least, size, span = grams, 1, length - GRAM + 1
    while size * 2 <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = np.minimum(least[:size - span], least[span - size:])
    text = np.repeat(np.arange(len(texts)), sizes)[:len(least)]
    inside = np.arange(len(least)) + length <= (first + sizes)[text]
    # A stretch ends where the hash or the text changes, and where its gram is passed though
    # the same gram follows: so no string occurs twice in one stretch.
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1]) | (grams[:len(least) - 1] == least[:-1])
    places = np.flatnonzero(inside)
    begins = places[new[places]]
    ends = places[np.append(new[places[1:]], True)] + length if len(places) else places
    owner = text[begins]
    return list(zip(owner.tolist(), (begins - first[owner]).tolist(), (ends - first[owner]).tolist(),
                    least[begins].tolist()))


def _first_and_later(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stretches in order, and which of them repeat one that starts earlier."""
    found = found[np.lexsort((found["start"], found["doc"], found["digest"], found["gram"]))]
    new = np.ones(len(found), bool)
    new[1:] = (found["gram"][1:] != found["gram"][:-1]) | (found["digest"][1:] != found["digest"][:-1])
    leader = found[np.maximum.accumulate(np.where(new, np.arange(len(found)), 0))]
    # Rows stored twice start at the same place: neither is earlier.
    return found, (found["doc"] != leader["doc"]) | (found["start"] != leader["start"])


def _frame(found: np.ndarray, keep_gram: bool) -> pd.DataFrame:
    return pd.DataFrame({"doc": found["doc"], "version": found["version"], "start": found["start"],
                         "end": found["end"], "gram": pd.array(found["gram"].astype(np.int64), "Int64")
                         if keep_gram else pd.array([None] * len(found), "Int64")})


def repeated_in_shard(texts: list[bytes], documents: np.ndarray, starts: np.ndarray,
                      length: int) -> list[tuple[int, int, int]]:
    """Spans (text, start, end) covered by strings of ``length`` that start earlier elsewhere.

    Earlier means in a document with a smaller number, or before in the same one.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    first = np.cumsum(sizes) - sizes
    order = suffix_array(joined)
    shared = common_prefixes(joined, order, length)
    text = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(joined)) - first[text]
    _, number = np.unique(documents, return_inverse=True)
    when = (number[text] << 40) + starts[text] + offset
    # Strings that run over the end of their text are artefacts of joining the texts.
    valid = offset + length <= sizes[text]
    when = np.where(valid, when, np.iinfo(np.int64).max)
    group = np.flatnonzero(shared[order] < length)
    earliest = np.repeat(np.minimum.reduceat(when[order], group), np.diff(np.append(group, len(order))))
    again = np.zeros(len(joined), bool)
    again[order] = when[order] > earliest
    places = np.flatnonzero(again & valid)
    if not len(places):
        return []
    breaks = np.flatnonzero((np.diff(places) > 1) | (np.diff(text[places]) > 0)) + 1
    begins, lasts = places[np.append(0, breaks)], places[np.append(breaks - 1, len(places) - 1)]
    return [(int(t), int(a), int(b) + length) for t, a, b in zip(text[begins], offset[begins], offset[lasts])]


def drop_repeated_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same document;
    overlaps count, and strings are judged on the input. ``length`` must exceed ``GRAM``.

    Returns ``doc_id``, ``kept`` (the remaining UTF-8 bytes, as binary: a cut may split a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed), one row per input
    row; other columns are ignored. A null text is empty. Rows with equal ``doc_id`` and
    text are the same document and lose the same bytes; a null ``doc_id`` comes last.
    """
    buckets = max(8, 4 * docs.rdd.getNumPartitions())
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)).alias("doc"),
                        F.hash("text").alias("version"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))

    def dealt(found: np.ndarray) -> pd.DataFrame:
        """Stretches per bucket; ``later`` are those that repeat one of the same batch."""
        found, later = _first_and_later(found)
        # Known repeats need no comparison: spread by document, they fill no gram's task.
        bucket = (np.where(later, found["doc"].astype(np.uint64), found["gram"]) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((later, bucket))
        found, bucket, later = found[order], bucket[order], later[order]
        parts = np.flatnonzero(np.diff(bucket * 2 + later)) + 1
        return pd.DataFrame([(int(b[0]), bool(late[0]), part.tobytes()) for b, late, part in zip(
            np.split(bucket, parts), np.split(later, parts), np.split(found, parts)) if len(part)],
            columns=["bucket", "later", "packed"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["bytes"].map(len).to_numpy()
            doc, version = batch["doc"].to_numpy(), batch["version"].to_numpy()
            found = [np.empty(0, STRETCH)]
            for rows in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) // SLAB)) + 1):
                slab = batch["bytes"].iloc[rows].tolist()
                views = [memoryview(t) for t in slab]
                found.append(np.array([(gram, xxhash.xxh3_64_intdigest(views[t][a:b]), doc[rows[t]],
                                        version[rows[t]], a, b) for t, a, b, gram in stretches(slab, length)], STRETCH))
            yield dealt(np.concatenate(found))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Repeated stretches (no gram), and those whose gram has other surroundings too."""
        later = np.frombuffer(b"".join(group["packed"][group["later"]]), STRETCH)
        found, again = _first_and_later(np.frombuffer(b"".join(group["packed"][~group["later"]]), STRETCH))
        first = found[~again]
        _, which = np.unique(first["gram"], return_inverse=True)
        kinds = np.ones(len(first), bool)
        kinds[1:] = (first["gram"][1:] != first["gram"][:-1]) | (first["digest"][1:] != first["digest"][:-1])
        varied = np.bincount(which, weights=kinds)[which] > 1 if len(first) else kinds
        return pd.concat([_frame(np.concatenate([later, found[again]]), False), _frame(first[varied], True)])

    packed_schema = "bucket int, later boolean, packed binary"
    spans = staged(texts.select("doc", "version", "bytes").mapInPandas(cut, packed_schema)
                   .groupBy("bucket").applyInPandas(compare, SPAN_SCHEMA), "repeat-spans")

    # Texts of the stretches that may overlap in part, dealt to shards by their gram.
    unsure = spans.where("gram is not null").distinct()
    weight = unsure.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
    shards = max(8, -(-2 * weight // SHARD))
    large = (unsure.groupBy("gram").agg(F.sum(F.col("end") - F.col("start")).alias("weight"))
             .where(F.col("weight") > SHARD).select("gram", F.lit(True).alias("large")))
    # One row per SHARD bytes of text at most: small enough for every task.
    unsure = unsure.join(F.broadcast(large), "gram", "left")
    unsure = unsure.groupBy("doc", "version").agg(F.collect_list(F.struct("gram", "start", "end", "large")).alias("parts"))
    pieces = (texts.select("doc", "version", "bytes").join(unsure.hint("shuffle_hash"), ["doc", "version"])
              .select("doc", "version", "bytes", F.explode("parts").alias("part"))
              .select(F.pmod("part.gram", F.lit(shards)).alias("shard"), "part.large", "doc", "version", "part.start",
                      F.substring("bytes", F.col("part.start") + 1, F.col("part.end") - F.col("part.start")).alias("piece")))

    def search(group: pd.DataFrame) -> pd.DataFrame:
        doc, version, start = (group[c].to_numpy() for c in ("doc", "version", "start"))
        found = repeated_in_shard(group["piece"].tolist(), doc, start, length)
        return pd.DataFrame([(doc[t], version[t], start[t] + a, start[t] + b) for t, a, b in found],
                            columns=["doc", "version", "start", "end"])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each string of the pieces as a stretch of its own, whose gram is its hash."""
        for batch in batches:
            found = []
            for doc, version, start, piece in zip(batch["doc"], batch["version"], batch["start"], batch["piece"]):
                for at in range(len(piece) - length + 1):
                    code = xxhash.xxh3_128_intdigest(piece[at:at + length])
                    found.append((code >> 64, code & (2 ** 64 - 1), doc, version, start + at, start + at + length))
            yield dealt(np.array(found, STRETCH))

    partial = pieces.where("large is null").drop("large").groupBy("shard").applyInPandas(
        search, "doc long, version int, start int, end int")
    strings = (pieces.where("large").select("doc", "version", "start", "piece").mapInPandas(split, packed_schema)
               .groupBy("bucket").applyInPandas(compare, SPAN_SCHEMA).where("gram is null"))
    cuts = (spans.where("gram is null").select("doc", "version", "start", "end").union(partial)
            .union(strings.select("doc", "version", "start", "end"))
            .groupBy("doc", "version").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(batch["bytes"], batch["starts"], batch["ends"]):
                kept, at, removed, runs = [], 0, 0, 0
                if starts is not None:
                    order = np.argsort(starts)
                    starts, reach = starts[order], np.maximum.accumulate(ends[order])
                    gaps = np.flatnonzero(starts[1:] > reach[:-1])
                    for a, b in zip(starts[np.append(0, gaps + 1)].tolist(), reach[np.append(gaps, -1)].tolist()):
                        kept.append(text[at:a])
                        at, removed, runs = b, removed + b - a, runs + 1
                kept.append(text[at:])
                rows.append((b"".join(kept), len(text), removed, runs))
            out = pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return (texts.join(cuts.hint("shuffle_hash"), ["doc", "version"], "left").select("doc_id", "bytes", "starts", "ends")
            .mapInPandas(remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
