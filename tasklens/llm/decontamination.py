"""Find documents that contain benchmark passages, also in pieces or in another order.

Words that start a five-word run of some benchmark item are seeds.  Where a
document has seeds of an item, greedy string tiling covers the item: the
longest common run that is still free on both sides is marked, again and
again, down to five words.  The share of the item's words that end up marked
does not depend on the order of its parts in the document.

Runs are compared by rolling hashes.  Benchmark items are small beside the
corpus, so their seeds travel to the documents in slices of bounded size, and
the corpus is never shuffled.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm.word_hashes import hash_shingles, hash_words
from tasklens.sources.tables import read_table

SEED_WORDS = 5
MIN_COVERAGE = 0.6
#: Characters of benchmark text that are searched for at once (about 16 bytes a word in each Python worker).
MAX_SLICE_CHARACTERS = 50_000_000

LEAK = "struct<item_id: bigint, n_words: int, covered_words: int, n_tiles: int, coverage: double>"


@dataclass
class BenchmarkIndex:
    """Seeds of benchmark items, sorted by hash, each with its item and position."""

    item_ids: list[int]
    n_words: np.ndarray
    seeds: np.ndarray
    items: np.ndarray
    positions: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> BenchmarkIndex:
        words = [hash_words(text.lower()) for _, text in rows]
        hashes = [hash_shingles(w, SEED_WORDS) if len(w) >= SEED_WORDS else w[:0] for w in words]
        items = np.repeat(np.arange(len(rows)), [len(h) for h in hashes])
        positions = np.concatenate([np.arange(len(h)) for h in hashes] or [np.empty(0, int)])
        seeds = np.concatenate(hashes or [np.empty(0, np.uint64)])
        order = np.argsort(seeds, kind="stable")
        n_words = np.array([len(h) + SEED_WORDS - 1 for h in hashes])
        return cls([r[0] for r in rows], n_words, seeds[order], items[order], positions[order])

    def leaks(self, text: str | None, min_coverage: float) -> list[dict]:
        """The items of which ``text`` covers ``min_coverage`` or more, by item."""
        words = hash_words((text or "").lower())
        if len(words) < SEED_WORDS or not len(self.seeds):
            return []
        runs = hash_shingles(words, SEED_WORDS)
        first = np.searchsorted(self.seeds, runs)
        at = np.flatnonzero(self.seeds[np.minimum(first, len(self.seeds) - 1)] == runs)
        if not len(at):
            return []
        first, times = first[at], np.searchsorted(self.seeds, runs[at], "right") - first[at]
        match = np.repeat(first - np.concatenate(([0], np.cumsum(times)[:-1])), times) + np.arange(times.sum())
        in_text, item, in_item = np.repeat(at, times), self.items[match], self.positions[match]
        found = []
        for k in np.unique(item):
            own, n = item == k, int(self.n_words[k])
            if SEED_WORDS * len(np.unique(in_item[own])) >= min_coverage * n:
                tiles = string_tiles(in_text[own], in_item[own])
                covered = sum(tiles)
                if covered >= min_coverage * n:
                    found.append({"item_id": self.item_ids[k], "n_words": n, "covered_words": covered,
                                  "n_tiles": len(tiles), "coverage": covered / n})
        return found


def string_tiles(in_text: np.ndarray, in_item: np.ndarray) -> list[int]:
    """Lengths of the greedy tiles, from the places where seeds of the item start in the text and in it."""
    order = np.lexsort((in_text, in_item - in_text))
    a, b = in_text[order], in_item[order]
    breaks = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
    starts, ends = np.concatenate(([0], breaks)), np.concatenate((breaks, [len(a)]))
    waiting = [(-int(e - s) - SEED_WORDS + 1, int(a[s]), int(b[s])) for s, e in zip(starts, ends)]
    heapq.heapify(waiting)
    text_used, item_used, tiles = set(), set(), []
    while waiting:
        length, i, j = heapq.heappop(waiting)
        free = [i + k not in text_used and j + k not in item_used for k in range(-length)]
        if all(free):
            text_used.update(range(i, i - length))
            item_used.update(range(j, j - length))
            tiles.append(-length)
            continue
        start = None
        for k, is_free in enumerate([*free, False]):  # what is left of the run waits again
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= SEED_WORDS:
                    heapq.heappush(waiting, (start - k, i + start, j + start))
                start = None
    return tiles


def _leaks(text: Column, index: BenchmarkIndex, min_coverage: float) -> Column:
    @F.pandas_udf(f"array<{LEAK}>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([index.leaks(t, min_coverage) for t in texts], dtype=object)

    return find(text)


def leaks_in(text: Column, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> Column:
    """An array of the items of ``benchmark`` (item_id, text) that a text column contains.

    Case is ignored.  Items under five words are not searched for, as they
    match by chance.  Null or empty texts, and an empty benchmark, give empty
    arrays.
    """
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    n = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0] // MAX_SLICE_CHARACTERS + 1
    slices = []
    for k in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        slices.append(_leaks(text, BenchmarkIndex.of(sorted(map(tuple, rows))), min_coverage))
    return F.concat(*slices)


def decontaminate(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item."""
    return docs.filter(F.size(leaks_in(F.col("text"), benchmark, min_coverage)) == 0)


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it contains."""
    docs, benchmark = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return docs.select("doc_id", leaks_in(F.col("text"), benchmark).alias("leaks")).select("doc_id", F.inline("leaks"))
