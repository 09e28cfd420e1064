"""Mixing of document sources to target weights, with repeats up to a limit.

Small sources that deserve much weight are repeated, but only ``max_epochs`` times:
what they cannot take is shared among the others by weight ("water-filling"). A
document is then taken a whole number of times, and once more if a seeded draw picks
it for the fractional rest.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesight.llm.storage import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Draws are cut into so many ranges to find where a source's quota is reached.
RANGES = 1 << 16

Weights = Callable[[list[str | None]], Mapping[str | None, float]]


def cyclic_weights(cycle: tuple[float, ...]) -> Weights:
    """Weights that repeat ``cycle`` over the sources in code-point order, null last."""
    def weigh(sources: list[str | None]) -> dict[str | None, float]:
        ordered = sorted(sources, key=lambda s: (s is None, s or ""))
        return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}
    return weigh


def fill_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float],
                 total: float, max_epochs: float) -> dict[str | None, float]:
    """Share ``total`` by weight; clamp each source at ``max_epochs`` times its size and
    reshare the excess among the rest until no source is above its limit."""
    targets: dict[str | None, float] = {}
    free = set(sizes)
    while free:
        left = total - sum(targets.values())
        weight = sum(weights[s] for s in free)
        over = {s for s in free if weight == 0 or left * weights[s] >= max_epochs * sizes[s] * weight}
        if not over:
            return targets | {s: left * weights[s] / weight for s in free}
        targets |= {s: float(max_epochs * sizes[s]) if weights[s] else 0.0 for s in over}
        free -= over
    return targets


def mix_plan(docs: DataFrame, weights: Weights, budget: float = 1.5, max_epochs: float = 2.0,
             seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``budget`` is the mix's size as a share of all words. Returns ``doc_id``, ``source``,
    ``version`` (a hash of the text), ``size`` (words), ``source_size``, ``target`` (of the
    source) and ``copies``, one row per input row. A null text has no words; a null source
    is a source of its own; an empty table gives an empty plan. Equal rows share one draw.

    The driver holds one row per source, as weights are given by source. The fractional
    rest is drawn in seeded order until the source's quota is met; documents that hold the
    larger half of a source's words are drawn independently first, so that the quota is
    met with small ones and misses by half a small document at most, as a rule.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    version = F.xxhash64("text")
    # The draw, uniform in 0..1, depends on the row alone: reruns agree under any split.
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", version), 11) / F.lit(float(1 << 53))
    sized = staged(docs.select("doc_id", "source", version.alias("version"), words.alias("size"),
                               draw.alias("draw")), "mix-sizes")
    sized = sized.withColumn("size_class", F.floor(F.log2(F.greatest("size", F.lit(1))) * 2).cast("int"))

    classes = sized.groupBy("source", "size_class").agg(F.sum("size").alias("size")).collect()
    sizes: dict[str | None, int] = {}
    for row in classes:
        sizes[row.source] = sizes.get(row.source, 0) + row.size
    targets = fill_targets(sizes, weights(list(sizes)), budget * sum(sizes.values()), max_epochs)
    sources = []
    for source, size in sizes.items():
        whole = int(targets[source] // size) if size else 0
        quota = targets[source] - whole * size
        below, small = 0, 0
        for row in sorted((r for r in classes if r.source == source), key=lambda r: r.size_class):
            if below >= size / 2:
                break
            below, small = below + row.size, row.size_class
        sources.append((source, size, targets[source], whole, quota, quota / size if size else 0.0, small))
    plan = docs.sparkSession.createDataFrame(
        sources, "plan_source string, source_size long, target double, whole int, quota double, "
                 "share double, small int")

    sized = sized.join(plan, F.col("source").eqNullSafe(F.col("plan_source")))
    # Large documents come first in the order, small ones fill up what is left.
    is_small = F.col("size_class") <= F.col("small")
    sized = sized.withColumn("place", F.when(is_small, F.col("draw") + 1).otherwise(F.col("draw")))
    drawn = sized.where(is_small | (F.col("draw") < F.col("share")))
    last = _last_places(drawn)
    taken = (F.col("place") <= F.col("last")) & (is_small | (F.col("draw") < F.col("share")))
    return (sized.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left")
            .select("doc_id", "source", "version", "size", "source_size", "target",
                    (F.col("whole") + F.coalesce(taken, F.lit(False)).cast("int")).alias("copies")))


def _last_places(drawn: DataFrame) -> DataFrame:
    """Per source, the place in its order at which the quota is reached.

    Words are summed by range of places first; only the range in which a source reaches
    its quota is ordered row by row, so no task sorts a whole source.
    """
    spot = F.floor(F.col("place") * RANGES).cast("long")
    ranges = drawn.groupBy("source", "quota", spot.alias("spot")).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("spot")) - F.col("size")
    ranges = ranges.withColumn("before", before).where(F.col("before") < F.col("quota"))
    edge = ranges.groupBy("source").agg(F.max_by(F.struct("spot", "before"), "spot").alias("edge"))
    edge = edge.select(F.col("source").alias("last_source"), F.col("edge.spot").alias("edge_spot"),
                       F.col("edge.before").alias("edge_before"))
    inside = drawn.join(edge, F.col("source").eqNullSafe(F.col("last_source")) & (spot == F.col("edge_spot")))
    so_far = F.sum("size").over(Window.partitionBy("last_source").orderBy("place"))
    inside = inside.withColumn("middle", F.col("edge_before") + so_far - F.col("size") / 2)
    # Without a document whose middle lies below the quota, all before this range are taken.
    return inside.groupBy("last_source").agg(F.coalesce(
        F.max(F.when(F.col("middle") <= F.col("quota"), F.col("place"))),
        F.min(F.col("edge_spot") / RANGES - 1e-12)).alias("last"))


def mixed_documents(docs: DataFrame, weights: Weights, budget: float = 1.5, max_epochs: float = 2.0,
                    seed: int = 0) -> DataFrame:
    """``docs`` with each row repeated as often as ``mix_plan`` takes it, columns unchanged."""
    plan = mix_plan(docs, weights, budget, max_epochs, seed)
    plan = plan.select(F.struct("doc_id", "source", "version").alias("mix_key"), "copies").distinct()
    keyed = docs.select(F.struct(*docs.columns).alias("row"),
                        F.struct("doc_id", "source", F.xxhash64("text").alias("version")).alias("row_key"))
    return (keyed.join(plan, F.col("row_key").eqNullSafe(F.col("mix_key"))).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("row.*"))


