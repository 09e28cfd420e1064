"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Scores are exact integer inner products. Several rows' components, made non-negative, lie
in separate fields of one wide integer; one multiplication with an anchor's component then
serves them all, and as no field ever overflows, the sums can be read off the fields
(Kronecker substitution). The wide integers fit the 53 exact bits of a double where
possible, so that matrix products do the work; else they are Python's.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesight.llm.storage import staged

#: Components become whole numbers of this fraction.
SCALE = 256
#: Rows and anchors that are multiplied at a time.
ROWS, ANCHORS = 16_384, 256
EXACT_BITS = 53
LONG = np.iinfo(np.int64)

_ARROW = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.int64())), ("values", pa.binary()),
                    ("whole", pa.bool_()), ("positives", pa.list_(pa.list_(pa.struct(
                        [("place", pa.int32()), ("id", pa.int64()), ("score", pa.int64())]))))])
_POSITIVES = "array<struct<place: int, id: long, score: long>>"
BLOCK = f"ids array<long>, labels array<long>, values binary, whole boolean, positives array<{_POSITIVES}>"
FOUND = "anchor_id long, place int, positive_id long, positive_score long, id long, score long"


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Integer inner products of all anchors with all rows, limited to 64 bits.

    Both are matrices of whole numbers (doubles) with a vector in each line.
    """
    if not rows.size or not anchors.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    a_low, r_low = int(anchors.min()), int(rows.min())
    bits = ((int(anchors.max()) - a_low) * (int(rows.max()) - r_low) * rows.shape[1]).bit_length() or 1
    if bits > EXACT_BITS:
        return _wide_products(anchors, rows, a_low, r_low, bits)
    fields = EXACT_BITS // bits
    width = -(-len(rows) // fields)
    padded = np.zeros((fields * width, rows.shape[1]))
    padded[:len(rows)] = rows - r_low
    packed = sum(np.ldexp(part, bits * i) for i, part in enumerate(padded.reshape(fields, width, -1)))
    sums = ((anchors - a_low) @ packed.T).astype(np.int64)
    scores = np.concatenate([(sums >> (bits * i)) & ((1 << bits) - 1) for i in range(fields)], axis=1)[:, :len(rows)]
    # (a - p)(r - q) summed is what the fields hold; add what the shifts p and q took away.
    shift = r_low * anchors.sum(1, keepdims=True) + (a_low * rows.sum(1) - a_low * r_low * rows.shape[1])
    return scores + shift.astype(np.int64)


def _wide_products(anchors: np.ndarray, rows: np.ndarray, a_low: int, r_low: int, bits: int) -> np.ndarray:
    """The same with all rows in one wide integer per component, of any size."""
    size = -(-bits // 8)
    whole = [[int(x) for x in row] for row in rows]
    packed = [int.from_bytes(b"".join((row[d] - r_low).to_bytes(size, "little") for row in whole), "little")
              for d in range(rows.shape[1])]
    out = np.zeros((len(anchors), len(rows)), np.int64)
    for line, anchor in zip(out, anchors):
        parts = [int(x) for x in anchor]
        sums = sum((a - a_low) * wide for a, wide in zip(parts, packed)).to_bytes(size * len(rows), "little")
        for i, row in enumerate(whole):
            score = (int.from_bytes(sums[i * size:(i + 1) * size], "little")
                     + r_low * sum(parts) + a_low * sum(row) - a_low * r_low * len(row))
            line[i] = max(LONG.min, min(LONG.max, score))
    return out


def blocks_of(rows: DataFrame, size: int) -> DataFrame:
    """Rows packed into blocks of ``size`` at most, each in the order of ids."""
    def block(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by("vec_id")
        vectors = table["embedding"].combine_chunks()
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        # Shorter vectors count as ending in zeros.
        values = np.zeros((len(table), int(lengths.max(initial=0))))
        values[np.arange(values.shape[1]) < lengths[:, None]] = np.floor(
            vectors.flatten().to_numpy(zero_copy_only=False) * float(SCALE))
        small = bool(np.abs(values).max(initial=0) < 2 ** 15)
        return pa.RecordBatch.from_pylist([{
            "ids": table["vec_id"].to_pylist(), "labels": table["label"].to_pylist(),
            "values": values.astype(np.int16 if small else np.float64).tobytes(), "whole": not small,
            "positives": table["positives"].to_pylist()}], _ARROW)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while len(batch):
                held.append(batch[:size - count])
                batch, count = batch[size - count:], count + len(held[-1])
                if count == size:
                    yield block(pa.Table.from_batches(held))
                    held, count = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    parts = max(1, math.ceil(rows.count() / size))
    wide = rows.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"), "positives")
    return wide.repartition(parts).mapInArrow(pack, BLOCK)


def _vectors(values: bytes, whole: bool, count: int) -> np.ndarray:
    return np.frombuffer(values, np.float64 if whole else np.int16).reshape(count, -1).astype(np.float64)


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores; of equal ones, the first."""
    places = np.flatnonzero(allowed)
    if len(places) <= count:
        return places
    found = scores[places]
    least = np.partition(found, -count)[-count]
    above = places[found > least]
    return np.concatenate([above, places[found == least][:count - len(above)]])


def closest(blocks: DataFrame, anchors: DataFrame, count: int, share: tuple[int, int] | None = None) -> DataFrame:
    """The ``count`` best rows for each of the anchors' ``positives``, from all blocks.

    Without ``share`` these are rows of the anchor's label. With it they are rows of other
    labels, with a score between those two percentages of the positive's.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                out = []
                rows = _vectors(pair["values"], pair["whole"], len(pair["ids"]))
                mine = _vectors(pair["a_values"], pair["a_whole"], len(pair["a_ids"]))
                wide = max(rows.shape[1], mine.shape[1])
                rows, mine = (np.pad(m, ((0, 0), (0, wide - m.shape[1]))) for m in (rows, mine))
                labels = np.array(pair["labels"])
                ids = np.array(pair["ids"], object)
                for anchor, label, positives, scores in zip(pair["a_ids"], pair["a_labels"], pair["a_positives"],
                                                            inner_products(mine, rows)):
                    for positive in positives:
                        if share:
                            low, high = -(-share[0] * positive["score"] // 100), share[1] * positive["score"] // 100
                            allowed = (labels != label) & (scores >= low) & (scores <= high)
                        else:
                            allowed = (labels == label) & (ids != anchor)
                        out += [{"anchor_id": anchor, "place": positive["place"], "positive_id": positive["id"],
                                 "positive_score": positive["score"], "id": ids[i], "score": scores[i]}
                                for i in _best(scores, allowed, count)]
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    (name, pa.int32() if name == "place" else pa.int64())
                    for name in ("anchor_id", "place", "positive_id", "positive_score", "id", "score")]))

    # Every block of rows meets every block of anchors, the stated queries.
    pairs = blocks.drop("positives").crossJoin(anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns]))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (pairs.mapInArrow(work, FOUND).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= count))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        share: tuple[int, int] = (30, 90)) -> DataFrame:
    """For each anchor and positive, the closest rows of other labels in a band below the positive.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A
    component x counts as floor(256 x). Rows with a null label or vector, or with a null or
    non-finite component, take no part. ``is_anchor`` picks the anchors; one with a null id
    is none, and of several with one id the least counts. An anchor's positives are the
    ``positives`` best other ids of its label, and a negative's score lies between the two
    percentages ``share`` of the positive's. Higher scores come first, then smaller ids,
    null ids last; repeated rows count each.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Scores beyond 64 bits count as its limits.
    """
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double") * SCALE) == float("inf")))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~odd).select(
        "vec_id", F.col("label").cast("long").alias("label"), "embedding", F.lit(None).cast(_POSITIVES).alias("positives"))
    blocks = staged(blocks_of(rows, ROWS), "vector-blocks")
    anchors = (rows.where(is_anchor & F.col("vec_id").isNotNull()).groupBy("vec_id")
               .agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"))
    anyone = F.array(F.struct(F.lit(0).alias("place"), F.lit(None).cast("long").alias("id"),
                              F.lit(None).cast("long").alias("score")))
    asked = staged(blocks_of(anchors.withColumn("positives", anyone), ANCHORS), "anchor-blocks")
    near = closest(blocks, asked, positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("rank").alias("place"), "id", "score")).alias("positives"))
    asked = staged(blocks_of(anchors.join(staged(near, "positives"), "vec_id"), ANCHORS), "anchor-blocks")
    return closest(blocks, asked, negatives, share).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
