"""URL filter: rules first, then a learned verdict on the words of host and path.

Site names run words together ("cheappillsnow"). A unigram Viterbi search splits them,
with word counts taken from the corpus; multinomial naive Bayes then scores the words of
host and path. It learns from the hosts themselves: one whose name has a word of
``UNWANTED`` is an example of what to block, every other host of what to allow. So words
that come along with the known ones ("win", "farm") count against a site, too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesight.llm.storage import staged

#: Words in the names of sites that no training corpus wants: adult content, gambling,
#: medicine and loan sellers, advertising and tracking, spam and stolen software.
UNWANTED = (
    "adult", "erotic", "escort", "hentai", "nude", "porn", "sexy", "xxx",
    "bet", "bets", "betting", "bingo", "casino", "gambling", "jackpot", "lottery", "poker", "roulette", "slots",
    "cialis", "pharmacy", "pill", "pills", "viagra", "loan", "loans", "payday", "replica",
    "ads", "adserver", "banner", "clickbait", "popup", "track", "tracker", "tracking",
    "malware", "phishing", "scam", "spam", "crack", "keygen", "torrent", "warez",
)

LONGEST_WORD = 20
#: Words of the corpus that the splitter knows, the most frequent ones.
VOCABULARY = 100_000
#: Slots of the naive Bayes model; words share one where their hashes meet.
SLOTS = 1 << 18


class Rule(NamedTuple):
    """Verdict on a host, its subdomains and all their paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty for a null or without "://"."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    after = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(after, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def ruled(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, or nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def count_words(texts: DataFrame, size: int = VOCABULARY) -> dict[str, int]:
    """The most frequent words of a-z in the column ``text`` with their counts, ``size`` at most.

    Words of about equal frequency are known together or not at all, so only the number of
    words at each frequency has to be compared, not the words themselves.
    """
    words = texts.select(F.explode(F.split(F.lower("text"), r"[^a-z]+")).alias("word")).where(
        F.length("word").between(1, LONGEST_WORD))
    counts = staged(words.groupBy("word").count().withColumn("level", F.floor(8 * F.log2("count"))), "word-counts")
    least, room = None, size
    for level, found in counts.groupBy("level").agg(F.count("word")).orderBy(F.desc("level")).collect():
        room -= found
        if room < 0:
            break
        least = level
    return {row["word"]: row["count"] for row in counts.where(F.col("level") >= F.lit(least)).collect()}


class Splitter(dict):
    """The likeliest words of each name, remembered while a task runs (up to ``limit`` names)."""

    def __init__(self, counts: dict[str, int], known: Sequence[str] = UNWANTED, limit: int = 100_000):
        super().__init__()
        # As if a million other words had been read, so that a small corpus splits names no finer.
        total = sum(counts.values()) + 1_000_000
        # Known words are words even where the corpus has none of them.
        self.scores = {word: math.log(n / total) for word, n in counts.items()}
        self.scores |= {word: max(self.scores.get(word, -math.inf), math.log(1e-5)) for word in known}
        self.unknown, self.limit = -math.log(total), limit

    def __missing__(self, name: str) -> tuple[str, ...]:
        """The Viterbi search: ``best[i]`` is the best score of the first ``i`` letters, and
        ``back[i]`` where the last word of that split starts. A word nobody knows gets ten
        times rarer with each letter."""
        best, back = [0.0], [0]
        for end in range(1, len(name) + 1):
            score, start = max(
                (best[start] + self.scores.get(name[start:end], self.unknown - (end - start - 1) * math.log(10)), start)
                for start in range(max(0, end - LONGEST_WORD), end))
            best.append(score)
            back.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[back[end]:end])
            end = back[end]
        found = tuple(reversed(words))
        if len(name) <= 100:
            if len(self) >= self.limit:
                self.clear()
            self[name] = found
        return found

    def words(self, text: str) -> list[str]:
        """Words of a host or path; all numbers count as the word "0"."""
        out = []
        for run in re.findall(r"[a-z]+|[0-9]+|[^\x00-\x7f]+", text.lower()):
            out.extend(self[run] if "a" <= run[0] <= "z" else ("0",) if run[0].isascii() else (run,))
        return out


def slot(word: str) -> int:
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) % SLOTS


def fit_odds(urls: DataFrame, splitter: Splitter, unwanted: Sequence[str] = UNWANTED,
             smoothing: float = 0.1) -> tuple[float, np.ndarray]:
    """Log odds of blocking a url before any word is read, and what each word adds to them.

    ``urls`` has ``host`` and ``path``. A host counts each of its words once, however many
    urls it has: one large site is one example. Without examples of both kinds the odds
    follow the kind there is, and nothing is blocked where there are none.
    """
    bad = frozenset(unwanted)
    shared = urls.sparkSession.sparkContext.broadcast(splitter)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = shared.value
        for batch in batches:
            rows = set()
            for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist()):
                words = split.words(host)
                blocked = not bad.isdisjoint(words)
                # Slot -1 counts the hosts themselves.
                rows.add((host, blocked, -1))
                rows.update((host, blocked, slot(word)) for word in words + split.words(path))
            yield pa.RecordBatch.from_pylist([dict(zip(("host", "blocked", "slot"), row)) for row in rows], pa.schema(
                [("host", pa.string()), ("blocked", pa.bool_()), ("slot", pa.int32())]))

    seen = urls.where("host != ''").mapInArrow(examples, "host string, blocked boolean, slot int").distinct()
    # At most two rows for each slot of the model.
    counts = np.zeros((2, SLOTS + 1))
    for row in seen.groupBy("blocked", "slot").count().collect():
        counts[int(row["blocked"]), row["slot"]] = row["count"]
    hosts, words = counts[:, -1] + smoothing, counts[:, :-1]
    known = words.sum(0) > 0
    shares = np.log((words + smoothing) / (words.sum(1, keepdims=True) + smoothing * max(1, known.sum())))
    prior = math.log(hosts[1] / hosts[0]) if counts[:, -1].any() else -1.0
    return prior, np.where(known, shares[1] - shares[0], 0.0)


def judge_urls(pages: DataFrame, texts: DataFrame, rules: Sequence[Rule] = (),
               unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """Host, path and verdict of every page's url.

    ``pages`` has ``page_id`` and ``url``; other columns are ignored. The words of ``texts``
    (column ``text``) teach the splitter. ``rules`` is a short list.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits, or null),
    ``verdict`` ("block" or "allow": the rule's, else the learned one) and ``odds`` (the
    learned log odds of blocking). A null or broken url has an empty host and path and
    odds below zero, so it is allowed. Repeated rows are judged each; empty tables give no rows.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    splitter = Splitter(count_words(texts), unwanted)
    prior, weights = fit_odds(urls, splitter, unwanted)
    shared = pages.sparkSession.sparkContext.broadcast((splitter, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, adds = shared.value
        for batch in batches:
            odds = [prior + sum(adds[slot(word)] for word in split.words(host) + split.words(path)) if host else -1.0
                    for host, path in zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            yield batch.append_column("odds", pa.array(odds, pa.float64()))

    scored = urls.mapInArrow(score, "page_id long, host string, path string, odds double")
    rule, ruling = ruled(rules, F.col("host"), F.col("path"))
    learned = F.when(F.col("odds") > 0, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(ruling, learned).alias("verdict"), "odds")
