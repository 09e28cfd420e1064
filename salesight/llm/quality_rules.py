"""Quality rules with an isolation forest over the rules' statistics.

Fixed limits catch texts that are too short or that repeat themselves. Stranger texts
(shouting, tables, symbol noise) show up as rows that random splits of the statistics
isolate quickly. All labelled rows set the path length below which a text is refused.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged
from salesight.llm.words import WordCodes, blank_words, gram_codes

SYMBOLS = "#*$%&|<>"
BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MIN_WORDS = 50
MAX_REPEAT_SHARE = 0.5
#: Bad texts that a limit must refuse for each good one it costs: a precision of 95 %.
BAD_PER_GOOD = 19
#: Share of the good labelled rows that a limit may cost, as some are mislabelled.
MAX_GOOD_SHARE = 0.001
#: Rows of a batch of whole texts that are returned at a time.
RETURNED_ROWS = 1000
#: A limit counts if chance would refuse so purely bad rows once in so many cases at most.
CHANCE = 10_000


def rule_statistics(text: str | None, codes: WordCodes) -> tuple[list[int], list[float]]:
    """The counts in ``BASE_COLUMNS`` and the shares that the forest judges.

    ``n_dup_lines``: lines with a word that equal an earlier line. ``n_repeat_words``:
    words inside a run of three words that occurs more than once in the text.
    """
    text = text or ""
    words = blank_words(text)
    n = len(words)
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    symbols = sum(map(text.count, SYMBOLS))
    seen: set[str] = set()
    dup_lines = lines = 0
    for line in text.split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            lines += 1
            dup_lines += line in seen
            seen.add(line)
    repeated = 0
    same_next = 0.0
    if n >= 3:
        values = codes.of(words)
        same_next = float(np.mean(values[1:] == values[:-1]))
        _, which, counts = np.unique(gram_codes(values, 3), return_inverse=True, return_counts=True)
        often = counts[which] > 1
        covered = np.zeros(n, bool)
        for i in range(3):
            covered[i:i + len(often)] |= often
        repeated = int(covered.sum())
    sample = text.encode("utf-8", "surrogatepass")
    upper = len(sample) - len(sample.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    marks = len(sample) - len(sample.translate(None, b"!?;:()[]{}=+_/\\\"~^@"))
    digits = len(sample) - len(sample.translate(None, b"0123456789"))
    total = max(n, 1)
    # Shares of rare things are held on a root scale, where small amounts still differ.
    shares = [np.sqrt(symbols / total), np.sqrt(upper / max(chars, 1)), np.sqrt(marks / total),
              np.sqrt(repeated / total), np.sqrt(same_next), np.sqrt(dup_lines / max(lines, 1)),
              np.sqrt(digits / max(chars, 1)), chars / total / 10]
    return [n, chars, symbols, dup_lines, repeated], [float(s) for s in shares]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Rows of ``BASE_COLUMNS`` with too few words, or too many of them repeated."""
    return (counts[:, 0] < MIN_WORDS) | (counts[:, 4] > MAX_REPEAT_SHARE * counts[:, 0])


@dataclass
class IsolationForest:
    """Trees of random splits, each a complete binary heap of ``depth`` levels."""

    features: np.ndarray    # trees x inner nodes
    thresholds: np.ndarray  # trees x inner nodes
    lengths: np.ndarray     # trees x leaves: expected path length
    norm: float

    @classmethod
    def fit(cls, rows: np.ndarray, trees: int = 100, subsample: int = 256, seed: int = 0) -> IsolationForest:
        draw = np.random.default_rng(seed)
        subsample = min(subsample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(subsample, 2)))))
        features = np.zeros((trees, 2 ** depth - 1), np.int64)
        thresholds = np.full(features.shape, np.inf)
        lengths = np.zeros((trees, 2 ** depth))
        for tree in range(trees):
            held = {0: rows[draw.choice(len(rows), subsample, replace=False)]}
            for node in range(2 ** depth - 1):
                part = held.pop(node, None)
                if part is None:
                    continue
                varying = np.flatnonzero(np.ptp(part, axis=0) > 0) if len(part) > 1 else []
                if not len(varying):
                    # A finished node sends all its rows down the left side.
                    held[2 * node + 1] = part
                    level = int(np.log2(node + 1))
                    leaf = (node + 1) * 2 ** (depth - level) - 2 ** depth
                    if lengths[tree, leaf] == 0:
                        lengths[tree, leaf] = level + _expected_length(len(part))
                    continue
                feature = draw.choice(varying)
                at = draw.uniform(part[:, feature].min(), part[:, feature].max())
                features[tree, node], thresholds[tree, node] = feature, at
                held[2 * node + 1] = part[part[:, feature] <= at]
                held[2 * node + 2] = part[part[:, feature] > at]
            for node, part in held.items():
                leaf = node - (2 ** depth - 1)
                if lengths[tree, leaf] == 0:
                    lengths[tree, leaf] = depth + _expected_length(len(part))
        return cls(features, thresholds, lengths, _expected_length(subsample))

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly scores in 0..1; higher means isolated sooner."""
        total = np.zeros(len(rows))
        index = np.arange(len(rows))
        depth = int(np.log2(self.lengths.shape[1]))
        for features, thresholds, lengths in zip(self.features, self.thresholds, self.lengths):
            node = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (rows[index, features[node]] > thresholds[node])
            total += lengths[node - len(thresholds)]
        return 2.0 ** (-total / len(self.features) / max(self.norm, 1e-9))


def _expected_length(n: int) -> float:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    return 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 1 else 0.0


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Up to ``size`` labelled documents in a fixed random order: ``text``, ``quality``."""
    chosen = (labels.where("quality is not null and doc_id is not null")
              .select(F.col("doc_id").alias("labelled"), "quality")
              .orderBy(F.xxhash64(F.lit(7), "labelled"), "labelled").limit(size))
    # At most ``size`` pairs of numbers: small enough for every task.
    return (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "quality"))


@dataclass
class FittedRules:
    """A forest per statistic with the score above which it refuses a text."""

    forests: list[IsolationForest]
    limits: list[float]

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([forest.scores(rows[:, [i]]) for i, forest in enumerate(self.forests)])


def fit_forests(rows: np.ndarray, good: np.ndarray) -> list[IsolationForest]:
    """A forest for each statistic of labelled ``rows``.

    One forest over all statistics would refuse harmless oddities (many digits, say) as
    readily as junk.
    """
    # Isolation finds what is rare, so bad rows make up a tenth of the forests' rows at most.
    bad = np.random.default_rng(0).permutation(np.flatnonzero(~good))[:max(1, np.count_nonzero(good) // 9)]
    mostly_good = rows[np.concatenate([np.flatnonzero(good), bad])]
    return [IsolationForest.fit(mostly_good[:, [i]], trees=50, seed=i) for i in range(rows.shape[1])]


def refusal_limit(scores: np.ndarray, good: np.ndarray, bad: np.ndarray, spare: float) -> float:
    """The score above which a statistic refuses texts; infinite if it tells no bad ones.

    ``good`` and ``bad`` count the labelled rows with each of the different ``scores``. A
    statistic counts if the rows beyond its limit are bad almost without exception, however
    few of all bad rows they are; at most ``spare`` may be good. The limit lies halfway to
    the next lower score.
    """
    if not len(scores):
        return np.inf
    order = np.argsort(-scores)
    scores, good, bad = scores[order], np.cumsum(good[order]), np.cumsum(bad[order])
    gain = np.where(good <= spare, bad - BAD_PER_GOOD * good, 0)
    best = int(gain.argmax())
    if gain[best] <= 0 or best + 1 == len(scores):
        return np.inf
    # Chernoff's bound on drawing rows as bad as these from all labelled ones.
    rows, everything = good[best] + bad[best], good[-1] + bad[-1]
    surprise = sum(part[best] * np.log(part[best] / rows * everything / part[-1]) for part in (good, bad) if part[best])
    return float((scores[best] + scores[best + 1]) / 2) if surprise > np.log(CHANCE) else np.inf


def measured_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``counts`` and ``shares`` (see ``rule_statistics``) of each row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            # One text at a time becomes a Python string: a batch may hold thousands of long ones.
            both = [rule_statistics(text.as_py(), codes) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([b[0] for b in both], pa.list_(pa.int64())),
                 pa.array([b[1] for b in both], pa.list_(pa.float64()))], names=["doc_id", "counts", "shares"])

    return staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, counts array<long>, shares array<double>"), "rule-statistics")


def fit_rules(measured: DataFrame, labels: DataFrame, sample_size: int = 4000) -> FittedRules | None:
    """Forests fitted to at most ``sample_size`` labelled documents, with limits set by all.

    Rows that fail the fixed limits take no part. Without good rows there is nothing to
    calibrate on: the result is None.
    """
    labels = labels.where("quality is not null and doc_id is not null").select(
        F.col("doc_id").alias("labelled"), (F.col("quality") == 1).alias("good"))
    words, repeated = F.col("counts")[0], F.col("counts")[4]
    rows = (measured.where((words >= MIN_WORDS) & (repeated <= MAX_REPEAT_SHARE * words))
            .join(labels, F.col("doc_id") == F.col("labelled")).select("doc_id", "shares", "good"))
    sample = rows.orderBy(F.xxhash64(F.lit(7), "doc_id"), "doc_id", "good", "shares").limit(sample_size).toPandas()
    good = sample["good"].to_numpy(bool)
    if not good.any():
        return None
    forests = fit_forests(np.array(sample["shares"].tolist()), good)
    fitted, known = FittedRules(forests, []), np.full(len(forests), np.inf)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = fitted.scores(np.array(batch["shares"].tolist()))
                left = (scores <= known).all(axis=1)
                yield pd.DataFrame({"statistic": np.tile(np.arange(len(forests)), left.sum()), "score": scores[left].ravel(),
                                    "good": np.repeat(batch["good"].to_numpy(bool)[left], len(forests))})

    # Good rows are refused, as mislabelled ones, only for junk that no other limit catches.
    for share in (0, MAX_GOOD_SHARE):
        # A forest has only as many different scores as splits, however many rows are labelled.
        counted = rows.select("shares", "good").mapInPandas(score, "statistic int, score double, good boolean").groupBy(
            "statistic", "score").agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas()
        spare = max(1, share * counted["good"].sum() / len(forests)) if share else 0
        parts = (counted[counted["statistic"] == i] for i in range(len(forests)))
        found = [refusal_limit(*(part[c].to_numpy() for c in ("score", "good", "bad")), spare) for part in parts]
        known = np.minimum(known, found)
    return FittedRules(forests, known.tolist())


def accepted_documents(docs: DataFrame, labels: DataFrame, sample_size: int = 4000) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns as they are."""
    fitted = fit_rules(measured_documents(docs), labels, sample_size)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            if batch.num_rows:
                both = [rule_statistics(text.as_py(), codes) for text in batch.column("text")]
                failed, anomaly = _judged(np.array([b[0] for b in both]), np.array([b[1] for b in both]), fitted)
                kept = ~failed & (anomaly <= 1)
                for start in range(0, len(kept), RETURNED_ROWS):
                    yield batch.slice(start, RETURNED_ROWS).filter(pa.array(kept[start:start + RETURNED_ROWS]))

    return docs.mapInArrow(accept, docs.schema)


def _judged(counts: np.ndarray, shares: np.ndarray, fitted: FittedRules | None) -> tuple[np.ndarray, np.ndarray]:
    """Failure of the fixed limits and anomaly of each text."""
    anomaly = (fitted.scores(shares) / fitted.limits).max(axis=1) if fitted else np.zeros(len(counts))
    return base_failed(counts), anomaly


def judge_documents(docs: DataFrame, labels: DataFrame, sample_size: int = 4000) -> DataFrame:
    """Rule counts and the verdict per document.

    Returns ``doc_id``, the columns of ``BASE_COLUMNS``, ``base_failed``, ``anomaly`` (the
    highest score over its limit, above 1 for refused texts) and ``kept``, one row per input row; other columns are ignored. Null and
    empty texts have no words and fail. Without usable labels only the fixed limits hold.
    """
    measured = measured_documents(docs)
    fitted = fit_rules(measured, labels, sample_size)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            counts = np.array(batch["counts"].tolist())
            failed, anomaly = _judged(counts, np.array(batch["shares"].tolist()), fitted)
            out = pd.DataFrame(counts, columns=BASE_COLUMNS)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out.assign(base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= 1))

    columns = ", ".join(f"{c} long" for c in ["doc_id", *BASE_COLUMNS])
    return measured.mapInPandas(
        judge, f"{columns}, base_failed boolean, anomaly double, kept boolean")
