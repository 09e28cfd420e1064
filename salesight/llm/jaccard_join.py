"""Near-duplicate documents by the exact Jaccard similarity of their word n-grams.

A document's n-grams are ordered rarest first. Two documents that are similar enough must
share one of the first few (the prefix), so only those are joined. Most documents end
sooner: where too many n-grams occur in no other document, no partner can exist.

1. ``_repeated_grams`` counts each n-gram's documents. N-grams travel in packed arrays, by
   range of their codes, and only those seen twice return to their document.
2. Documents that share a prefix n-gram and have similar sizes form candidate groups.
3. ``_link_group`` searches a group from one document to the next: a document that was
   reached is not compared again with those already compared, so a group of thousands of
   near copies costs about one comparison per member, not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.components import connected_components
from salesight.llm.storage import staged
from salesight.llm.words import LOWER, WordCodes, gram_codes

#: A packed n-gram has 50 bits of its code and the place of its document in a chunk.
PLACE_BITS = np.uint64(14)
#: Documents and n-grams packed together at most (a longer text is a chunk of its own); they
#: set how much memory a task needs.
CHUNK_ROWS, CHUNK_GRAMS = 1 << 12, 400_000
#: An n-gram in so many documents of a chunk is sent out to be counted once, with their
#: number, so that no n-gram, however common, fills the task that counts it.
COMMON = 8
#: The place of an entry that stands for all documents of its chunk.
ALL_PLACES = np.uint64((1 << 14) - 1)
#: N-grams in a block of a candidate group; larger groups are split into pairs of blocks.
BLOCK_GRAMS = 2_000_000


def gram_set(text: str | None, n: int, codes: WordCodes) -> np.ndarray:
    """Sorted distinct codes of a text's n-grams; of all its words if it has fewer."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    return np.unique(gram_codes(codes.of(words), min(n, len(words)))) if words else np.empty(0, np.uint64)


def prefix_size(size: int, percent: int) -> int:
    """How many first n-grams hold one of every partner's."""
    return size - math.ceil(percent * size / 100) + 1


def _repeated_grams(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per row: ``doc_id``, ``version`` (a hash of the text), ``size``, ``key`` (a digest of
    the set) and ``grams``.

    ``grams`` holds the n-grams that other documents share, rarest first, as 64-bit
    integers. It is null where too few are shared for any partner, and for further copies
    of a set within a chunk.
    """
    # Odd, so that the remainder also depends on the bits that packing cuts off.
    buckets = max(8, 8 * docs.rdd.getNumPartitions()) | 1
    schema = ("chunk long, bucket int, packed binary, counts binary, doc_ids array<long>, versions binary, "
              "sizes binary, keys binary, common binary, common_buckets binary")
    columns = ["chunk", "bucket", "packed", "counts", "doc_ids", "versions", "sizes", "keys", "common", "common_buckets"]
    nothing = (None,) * 6
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), *[pa.binary()] * 5]

    def packed(chunk: int, part: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        """The n-grams of a chunk's documents by bucket, and a row that describes them."""
        keys, held, seen = [], [np.empty((2, 0), np.uint64)], set()
        for place, grams in enumerate(sets):
            key = xxhash.xxh3_128_digest(grams.tobytes())
            keys.append(key)
            if key not in seen:
                seen.add(key)
                held.append(np.stack([(grams << PLACE_BITS) | np.uint64(place), grams >> np.uint64(34)]))
        held = np.concatenate(held, axis=1)
        bucket = (held[1] % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((held[0], bucket))
        packed, bucket = held[0][order], bucket[order]
        del held, order
        grams = packed >> PLACE_BITS
        starts = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (bucket[1:] != bucket[:-1]))[:len(grams)])
        counts = np.diff(np.append(starts, len(grams)))
        del grams
        often = counts >= COMMON
        common, starts, counts = np.repeat(often, counts), starts[often], counts[often].astype(np.uint32)
        single, heads = packed[~common], packed[starts] | ALL_PLACES
        ends = np.cumsum(np.bincount(bucket[~common], minlength=buckets)).tolist()
        head_ends = np.cumsum(np.bincount(bucket[starts], minlength=buckets)).tolist()
        # The entries that ``counts`` belongs to come last.
        rows = [(chunk, b, single[a:e].tobytes() + heads[c:d].tobytes(), counts[c:d].tobytes(), *nothing)
                for b, (a, e, c, d) in enumerate(zip([0, *ends], ends, [0, *head_ends], head_ends)) if e > a or d > c]
        rows.append((chunk, chunk % buckets, None, None, part.column("doc_id").to_pylist(),
                     part.column("version").to_numpy().tobytes(), np.array([len(g) for g in sets], np.int64).tobytes(),
                     b"".join(keys), packed[common].tobytes(), bucket[common].astype(np.uint32).tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, chunk = WordCodes(), TaskContext.get().partitionId() << 24
        for batch in batches:
            start, sets, total = 0, [], 0
            # One text at a time becomes a Python string: a batch may hold thousands of long ones.
            for end, text in enumerate(batch.column("text"), 1):
                sets.append(gram_set(text.as_py(), n, codes))
                total += len(sets[-1])
                if len(sets) == CHUNK_ROWS or total >= CHUNK_GRAMS or end == batch.num_rows:
                    yield packed(chunk, batch.slice(start, end - start), sets)
                    start, sets, total, chunk = end, [], 0, chunk + 1

    def count(group: pd.DataFrame) -> pd.DataFrame:
        """Keep the n-grams of a bucket that occur in two documents or more."""
        described = group["packed"].isna()
        parts = [np.frombuffer(p, np.uint64) for p in group["packed"][~described]]
        if not parts:
            return group
        packed = np.concatenate(parts)
        _, which, counts = np.unique(packed >> PLACE_BITS, return_inverse=True, return_counts=True)
        start = 0
        for part, documents in zip(parts, group["counts"][~described]):
            heads = np.frombuffer(documents, np.uint32).astype(np.int64)
            counts[which[start + len(part) - len(heads):start + len(part)]] += heads - 1
            start += len(part)
        counts = np.minimum(counts, 2 ** 32 - 1).astype(np.uint32)[which]
        rows, start = [], 0
        for chunk, part in zip(group["chunk"][~described], parts):
            own = slice(start, start + len(part))
            again = counts[own] > 1
            start += len(part)
            if again.any():
                rows.append((chunk, group["bucket"].iloc[0], part[again].tobytes(), counts[own][again].tobytes(),
                             *nothing))
        return pd.concat([group[described], pd.DataFrame(rows, columns=columns)])

    def order(group: pd.DataFrame) -> pd.DataFrame:
        """Give a chunk's documents their repeated n-grams back, rarest first."""
        described = group[group["packed"].isna()].iloc[0]
        sizes = np.frombuffer(described["sizes"], np.int64)
        keys = [described["keys"][i:i + 16] for i in range(0, 16 * len(sizes), 16)]
        shared = group[group["packed"].notna()]
        packed = np.frombuffer(b"".join(shared["packed"]), np.uint64)
        counts = np.frombuffer(b"".join(shared["counts"]), np.uint32)
        # The bucket restores the bits that packing cut off, enough to tell n-grams apart.
        bucket = np.repeat(shared["bucket"].to_numpy(np.uint64), [len(p) // 8 for p in shared["packed"]])
        places = (packed & ALL_PLACES).astype(np.int64)
        grams = (packed >> PLACE_BITS) | (bucket << np.uint64(50))
        # Common n-grams came back once; each document that holds one gets it with its count.
        heads = places == int(ALL_PLACES)
        if heads.any():
            common = np.frombuffer(described["common"], np.uint64)
            held = (common >> PLACE_BITS) | (np.frombuffer(described["common_buckets"], np.uint32).astype(np.uint64) << np.uint64(50))
            known, first = np.unique(grams[heads], return_index=True)
            counts = np.concatenate([counts[~heads], counts[heads][first][np.searchsorted(known, held)]])
            grams = np.concatenate([grams[~heads], held])
            places = np.concatenate([places[~heads], (common & ALL_PLACES).astype(np.int64)])
        rank = np.lexsort((grams, counts, places))
        grams, ends = grams[rank], np.cumsum(np.bincount(places, minlength=len(sizes)))
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        possible = (ends - starts) * 100 >= percent * sizes
        return pd.DataFrame({"doc_id": pd.array(list(described["doc_ids"]), "Int64"),
                             "version": np.frombuffer(described["versions"], np.int64), "size": sizes, "key": keys, "grams": [
            grams[a:b].tobytes() if ok and b > a else None for a, b, ok in zip(starts, ends, possible)]})

    packed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("version")).mapInArrow(pack, schema)
    counted = packed.groupBy("bucket").applyInPandas(count, schema)
    return counted.groupBy("chunk").applyInPandas(order, "doc_id long, version long, size long, key binary, grams binary")


def _link_group(group: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links that connect all documents of a group which are connected by similarity.

    Rows have ``row``, ``size``, ``grams`` (rarest first, alike in all rows) and ``block``.
    With two blocks only pairs across them are compared; each pair is compared once at most.
    """
    rows, sizes, block = (group[c].to_numpy() for c in ("row", "size", "block"))
    lengths = np.array([len(g) // 8 for g in group["grams"]])
    starts = np.cumsum(lengths) - lengths
    _, grams = np.unique(np.frombuffer(b"".join(group["grams"]), np.uint64), return_inverse=True)
    n, across = len(rows), len(np.unique(block)) > 1
    # N-grams that no other document has fill the prefix first.
    prefix = np.array([prefix_size(int(s), percent) for s in sizes]) - (sizes - lengths)
    owner = np.repeat(np.arange(n), prefix)
    heads = grams[_stretches(starts, prefix)]
    by_gram = np.argsort(heads, kind="stable")
    listed, counts = owner[by_gram], np.bincount(heads, minlength=grams.max() + 1)
    list_starts = np.cumsum(counts) - counts
    # N-grams per range of codes: two documents share at most the smaller count of each.
    ranges = np.zeros((n, 32), np.int64)
    np.add.at(ranges, (np.repeat(np.arange(n), lengths), grams * 32 // (grams.max() + 1)), 1)

    links, unseen = [], np.ones(n, bool)
    marked = np.zeros(grams.max() + 1, bool)
    for first in range(n):
        if not unseen[first]:
            continue
        unseen[first] = False
        queue = [first]
        while queue:
            x = queue.pop()
            head = grams[starts[x]:starts[x] + prefix[x]]
            near = listed[_stretches(list_starts[head], counts[head])]
            near = near[unseen[near]]
            if across:
                near = near[block[near] != block[x]]
            if not len(near):
                continue
            near, common = np.unique(near, return_counts=True)
            # Overlap that a pair of these sizes needs; sizes too far apart cannot reach it.
            need = -(-percent * (sizes[x] + sizes[near]) // (100 + percent))
            most = np.minimum(sizes[x], sizes[near])
            # Beyond the shared prefix n-grams, at most what follows the prefixes can match.
            most = np.minimum(most, common + np.maximum(lengths[x] - prefix[x], lengths[near] - prefix[near]))
            most = np.minimum(most, np.minimum(ranges[x], ranges[near]).sum(axis=1))
            near = near[most >= need]
            if not len(near):
                continue
            own = grams[starts[x]:starts[x] + lengths[x]]
            marked[own] = True
            both = np.add.reduceat(marked[grams[_stretches(starts[near], lengths[near])]].astype(np.int64),
                                   np.cumsum(lengths[near]) - lengths[near])
            marked[own] = False
            alike = near[100 * both >= percent * (sizes[x] + sizes[near] - both)]
            unseen[alike] = False
            queue += alike.tolist()
            links += [(int(rows[first]), int(rows[y])) for y in alike]
    return links


def _stretches(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all stretches, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def _grouped(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id``, ``version`` (a hash of the text), ``size`` and ``group`` of each row."""
    sets = staged(_repeated_grams(docs, n, percent).withColumn("row", F.monotonically_increasing_id()), "gram-sets")
    # Copies count once: one row stands for each different set.
    classes = sets.where("grams is not null").groupBy("key").agg(F.min("row").alias("row"))
    classes = staged(sets.where("grams is not null").join(classes, ["key", "row"]), "gram-classes")

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for size, grams in zip(batch["size"], batch["grams"]):
                grams = np.frombuffer(grams, np.int64)
                parts.append(grams[:prefix_size(size, percent) - (size - len(grams))])
            counts = [len(p) for p in parts]
            yield pd.DataFrame({"gram": np.concatenate([*parts, np.empty(0, np.int64)]),
                                "row": np.repeat(batch["row"].to_numpy(), counts),
                                "size": np.repeat(batch["size"].to_numpy(), counts)})

    # Sizes of similar sets lie in the same range or in neighbouring ones.
    size_range = F.floor(F.log("size") / math.log(100 / percent)).cast("int")
    heads = classes.select("row", "size", "grams").mapInPandas(heads, "gram long, row long, size long")
    heads = staged(heads.select("gram", "row", size_range.alias("range")), "gram-heads")
    first = heads.groupBy("gram", "range").agg(F.min("row").alias("first"))
    within = heads.join(first, ["gram", "range"]).select(F.col("row").alias("a"), F.col("first").alias("b"))
    across = first.join(first.select("gram", (F.col("range") - 1).alias("range"), F.col("first").alias("next")),
                        ["gram", "range"]).select("first", "next")
    candidates = connected_components(within.union(across))

    members = candidates.join(classes.select("row", "size", "grams"), F.col("node") == F.col("row"))
    weight = (F.octet_length("grams") / 8).cast("long")
    blocks = members.groupBy("root").agg(F.ceil(F.sum(weight) / BLOCK_GRAMS).cast("int").alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    # A member of a split group meets each block once, its own included.
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                             "row", "size", "grams", "block")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        # Rows in a fixed order make the links the same on every run.
        return pd.DataFrame(_link_group(group.sort_values("row"), percent), columns=["a", "b"], dtype="int64")

    links = members.groupBy("root", "low", "high").applyInPandas(link, "a long, b long")
    groups = connected_components(links)

    named = classes.select("key", "row").join(groups, F.col("node") == F.col("row")).select("key", "root")
    # Sets outside any link still group their own copies, by their digest.
    return sets.select("doc_id", "version", "size", "key", "row").join(named, "key", "left").withColumn(
        "group", F.when(F.col("size") == 0, F.struct(F.col("row").alias("root"), F.lit(None).cast("binary").alias("key")))
        .when(F.col("root").isNotNull(), F.struct("root", F.lit(None).cast("binary").alias("key")))
        .otherwise(F.struct(F.lit(None).cast("long").alias("root"), "key"))).select("doc_id", "version", "size", "group")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by pairs of at least ``percent`` similarity.

    The similarity of two documents is the Jaccard index of their sets of lower-cased
    ``n``-word runs; a shorter text is one run. Returns ``doc_id``, ``n_shingles`` (the set's
    size) and ``component_id`` (the group's smallest ``doc_id``), one row per input row;
    other columns are ignored. Texts without words, and null texts, stay alone. Equal sets
    always share a group; a null ``doc_id`` never names one that has others.
    """
    grouped = _grouped(docs, n, percent)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.alias("g").join(smallest.alias("s"), F.col("g.group").eqNullSafe(F.col("s.group")))
            .select("doc_id", F.col("size").alias("n_shingles"), "component_id"))


def one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each similar group: the one with the smallest ``doc_id``.

    Columns stay as they are. Rows without a ``doc_id`` come last; the text's hash decides
    between rows that share one. Of rows stored more than once, one stays.
    """
    rows = _grouped(docs, n, percent).groupBy("group", "doc_id", "version").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("kept_id"),
                           F.col("version").alias("kept_version"), "copies")).alias("first")
    kept = staged(rows.groupBy("group").agg(first).select("first.*"), "kept-documents")
    # Aliases tell the documents' columns from those of the same name here.
    given, version = docs.alias("d"), F.xxhash64("d.text")
    same = F.col("d.doc_id").eqNullSafe(F.col("k.kept_id")) & (version == F.col("k.kept_version"))
    single, repeated = kept.where("copies = 1").alias("k"), kept.where("copies > 1").alias("k")
    out = given.join(single, same, "left_semi")
    # Most tables hold no row twice, and then their texts need not be read again.
    if repeated.isEmpty():
        return out
    once = given.join(repeated, same, "left_semi").select(F.struct("*").alias("row")).groupBy(
        "row.doc_id", F.xxhash64("row.text")).agg(F.first("row").alias("row"))
    return out.union(once.select("row.*"))
