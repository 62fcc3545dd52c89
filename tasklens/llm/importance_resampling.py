"""Draw the documents that look most like a target collection, by importance weights of hashed word runs.

Texts become columns of words with Arrow kernels: lower-case, split, flatten,
and encode as indices of a dictionary.  Shifted indices form longer runs; only
distinct ones are spelled out and hashed to a bucket.  Each bucket's gain is
the logarithm of how much more of the target than of the corpus lies in it.
A document's weight is the mean gain of its runs.  Noise with a Gumbel
distribution turns the highest scores into a random draw without replacement,
with chances in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklens.llm.slices import spans
from tasklens.sources.tables import read_table, write_version

BUCKETS = 10_000
#: Characters of text that are taken apart at once.
SLICE_CHARACTERS = 8_000_000
#: ASCII characters other than digits and (lower-case) letters part words.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts as one dictionary column, and which text each is from."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), _GAP)
    flat, parent = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(flat), 0)
    return flat.filter(filled).dictionary_encode(), parent.filter(filled).to_numpy()


def _bucket(name: str, buckets: int) -> int:
    return zlib.crc32(name.encode()) % buckets


def features(texts: pa.Array, max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``max_words`` words, the text that each is from, and the number of words by text."""
    coded, parent = _words(texts)
    names, run = np.array(coded.dictionary.to_pylist(), object), coded.indices.to_numpy().astype(np.int64)
    word, n_words = run, np.bincount(parent, minlength=len(texts))
    in_bucket, of_text = [np.array([_bucket(n, buckets) for n in names], np.int64)[run]], [parent]
    first = names
    for k in range(1, max_words):
        within = parent[k:] == parent[: len(parent) - k]
        pairs = (run[:-1] * len(names) + word[k:])[within]
        distinct, at = np.unique(pairs, return_inverse=True)
        first = first[distinct // len(names)] + " " + names[distinct % len(names)] if len(distinct) else first[:0]
        in_bucket.append(np.array([_bucket(n, buckets) for n in first], np.int64)[at])
        of_text.append(parent[: len(parent) - k][within])
        run = np.zeros(len(within), np.int64)
        run[within] = at
    return np.concatenate(in_bucket), np.concatenate(of_text), n_words


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of parts of the batches: some Arrow string kernels misread arrays that begin within a buffer."""
    for batch in batches:
        for start, end in spans(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist(), SLICE_CHARACTERS):
            yield batch.take(pa.array(np.arange(start, end)))


def bucket_counts(texts: DataFrame, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of ``texts`` (text) fall into each bucket; tasks send one sum per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in _slices(batches):
            total += np.bincount(features(part["text"], max_words, buckets)[0], minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    sums = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    found = np.zeros(buckets, np.int64)
    for bucket, n in sums.collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, one added to each."""
    all_corpus, all_target = (float(c.sum()) + len(c) for c in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, max_words: int = 1) -> DataFrame:
    """``doc_id``, ``n_features``, ``n_words`` and ``weight`` (the floored mean gain, or 0) of every document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            in_bucket, of_text, n_words = features(part["text"], max_words, len(gains))
            n = np.bincount(of_text, minlength=part.num_rows)
            order = np.argsort(of_text, kind="stable") if max_words > 1 else slice(None)
            sums = np.concatenate(([0], np.cumsum(gains[in_bucket[order]])))
            ends = np.cumsum(n)
            weight = (sums[ends] - sums[ends - n]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], *(pa.array(c.astype(np.int64)) for c in (n, n_words, weight))], ["doc_id", "n_features", "n_words", "weight"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return ids.mapInArrow(measure, "doc_id long, n_features long, n_words long, weight long")


def rank_highest(scored: DataFrame, eligible: str, percent: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` highest scores among the ``eligible`` rows; ties go to smaller documents.

    ``scored`` must be a stored table.  Scores are whole thousandths of
    logarithms, so there are some ten thousands of them at any size of the
    table.  Counts by score tell where the draw ends and at which rank each
    score begins; rows are only ordered within a score.
    """
    counts = scored.filter(eligible).groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted, before, starts = percent * sum(r["count"] for r in counts) // 100, 0, []
    for score, n in counts:
        if before >= wanted:
            break
        starts.append((score, before))
        before += n
    drawn = F.expr(eligible) & (F.col("score") >= starts[-1][0]) if starts else F.lit(False)
    starts = scored.sparkSession.createDataFrame(starts, "score long, before long")
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id")) + F.col("before")
    ranked = scored.filter(drawn).join(F.broadcast(starts), "score").withColumn("rank", within)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")).cast("long")).select(*scored.columns, "rank")
    return ranked.unionAll(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, min_words: int = 20,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text), with those like ``target`` (text) more likely.

    Every document returns with its number of word runs (``n_features``), its
    ``weight`` and noisy ``score`` in thousandths, and its ``rank`` if it was
    drawn.  Only documents of ``min_words`` words or more can be drawn.  The
    noise hangs on ``seed`` and ``doc_id`` alone, so a draw can be repeated.

    Null and empty texts have no features and weight 0.  Repeated rows each
    take a place in the draw.  Other columns are ignored; an empty table
    gives an empty result, and an empty target one by plain rarity of words.
    """
    gains = bucket_gains(bucket_counts(docs, max_words, buckets), bucket_counts(target, max_words, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weigh(docs, gains, max_words).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = write_version(scored, docs.sparkSession, "importance_scores")
    return rank_highest(scored, f"n_words >= {min_words}", percent).select("doc_id", "n_features", "weight", "score", "rank")


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
