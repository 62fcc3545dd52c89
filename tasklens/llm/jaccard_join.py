"""Find documents whose sets of word n-grams overlap almost completely, without missing a pair.

All sets list their shingles in one order, rare ones first.  Two sets with
Jaccard similarity ``s`` share so much that the first ``1 - s`` of each list
must have a shingle in common, so each such shingle names a tile in which
linked sets meet.  The order only decides how full the tiles get.  A shingle is
no more frequent than its rarest word, so word counts give the order; shingles
of passages that many documents share come last and rarely name a tile.

Within tiles, pairs are tried in steps of rising cost: sizes, then hashed
bitmaps, whose bit counts bound the overlap from above, then the exact
intersection of sorted shingle arrays.  First each set is compared with two
sets of each of its tiles, drawn by hash.  That joins nearly all groups, however large,
with a number of pairs in proportion to the tiles' members.  Only tiles whose
members are still in different groups compare all of these, by bands of
similar size and block by block inside tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm.components import connected_components
from tasklens.llm.slices import spans
from tasklens.llm.word_hashes import BASE, hash_shingles, hash_words, mix
from tasklens.sources.tables import read_table, write_version

BLOCK = 512
GROUP = ["tile", "band", "i", "j"]
#: Words whose counts travel to all tasks (16 bytes each).
MAX_FREQUENT = 200_000
#: Characters of text whose words are counted at once.
SLICE_CHARACTERS = 8_000_000
#: Up to so many ids (8 bytes each) are broadcast to pick documents; more are joined by shuffle.
MAX_BROADCAST_IDS = 1_000_000


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word runs of ``text``; of all its words, if there are fewer."""
    return np.unique(hash_shingles(hash_words(text), width))


@dataclass(frozen=True)
class Similarity:
    """The threshold ``percent / 100`` and what follows from it."""

    percent: int

    def linked(self, shared, size_a, size_b):
        """Whether ``100 * intersection >= percent * union``."""
        return (100 + self.percent) * shared >= self.percent * (size_a + size_b)

    def prefix(self, size: int) -> int:
        """How many shingles of an ordered set must hold one of any linked set's own."""
        return size + self.percent * size // -100 + 1

    def band(self, size: Column) -> Column:
        """Size bands such that linked sets are in the same or in neighbouring ones."""
        return F.floor(F.log(size) / math.log(100.01 / self.percent)).cast("int")


@dataclass(frozen=True)
class FrequentWords:
    """Hashes of the most frequent words, sorted, and how often each occurs."""

    hashes: np.ndarray
    counts: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        """The count of each word; 0 for those not listed."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.counts[at], 0)

    def ordered_set(self, text: str | None, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The shingle set of ``text``, sorted by hash, and again with the rarest first."""
        words = hash_words(text)
        shingles, first = np.unique(hash_shingles(words, width), return_index=True)
        counts = self.of(words)
        rarest = np.min([counts[k : len(counts) - width + 1 + k] for k in range(width)], axis=0) if len(words) > width else counts[:1]
        return shingles, shingles[np.argsort(rarest[first], kind="stable")]


def frequent_words(docs: DataFrame) -> FrequentWords:
    """Count the words of all of ``docs``; the ``MAX_FREQUENT`` most frequent are kept.

    Words that a slice of documents has only once or twice are not reported.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for start, end in spans([len(t or "") for t in texts], SLICE_CHARACTERS):
                found, times = np.unique(np.concatenate([hash_words(t) for t in texts[start:end]]), return_counts=True)
                yield pd.DataFrame({"word": found[times > 2].view(np.int64), "n": times[times > 2]})

    sums = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = sums.orderBy(F.desc("n"), "word").limit(MAX_FREQUENT).toPandas()
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return FrequentWords(hashes[order], top["n"].to_numpy(np.int64)[order])


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each hashed shingle, in 2 to 4 times as many bits (64 at least)."""
    width = max(64, 1 << (2 * len(shingles)).bit_length())
    bits = np.zeros(width, np.uint8)
    bits[(mix(shingles) & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits).tobytes()


def _folded(bits: np.ndarray, width: int) -> np.ndarray:
    """The same shingles in a bitmap of ``width`` bytes."""
    return np.bitwise_or.reduce(bits.reshape(*bits.shape[:-1], -1, width), axis=-2)


def may_link(similarity: Similarity, size_a: int, bits_a: bytes, size_b: np.ndarray, bits_b: list[bytes]) -> np.ndarray:
    """Which of the sets ``b`` can be linked with ``a``, going by their bits: no linked pair is missed."""
    a, possible = np.frombuffer(bits_a, np.uint8), np.zeros(len(bits_b), bool)
    widths = np.array([len(b) for b in bits_b])
    near = similarity.linked(np.minimum(size_a, size_b), size_a, size_b)
    for width in np.unique(widths[near]):
        at = np.flatnonzero(near & (widths == width))
        own = min(len(a), width)
        others = _folded(np.frombuffer(b"".join([bits_b[i] for i in at]), np.uint8).reshape(len(at), width), own)
        mine = _folded(a, own)
        missing_b = np.bitwise_count(mine & ~others).sum(axis=1, dtype=np.int64)
        missing_a = np.bitwise_count(others & ~mine).sum(axis=1, dtype=np.int64)
        shared = np.minimum(size_a - missing_b, size_b[at] - missing_a)
        possible[at] = similarity.linked(shared, size_a, size_b[at])
    return possible


def shingle_sets(docs: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    """Size, name, bitmap and tiles of the shingle set of every row of ``docs`` (doc_id, text)."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(docs))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = [frequent.value.ordered_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s, _ in both],
                "set_id": [int(mix(mix(s ^ np.uint64(BASE)).sum(keepdims=True)).view(np.int64)[0]) for s, _ in both],
                "bits": [bitmap(s) for s, _ in both],
                "tiles": [rare[: similarity.prefix(len(rare)) if len(rare) else 0].view(np.int64) for _, rare in both]})

    return docs.select("doc_id", "text").mapInPandas(
        measure, "doc_id long, n_shingles long, set_id long, bits binary, tiles array<long>")


def _sent(ids: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it is small enough to spare the texts a shuffle."""
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def _exact_links(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) of set ids whose shingles really overlap enough."""
    spark = docs.sparkSession
    pairs = write_version(pairs, spark, "set_pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    wanted = write_version(nodes.select("set_id", "doc_id").join(wanted, "set_id"), spark, "paired_sets")
    texts = docs.select("doc_id", "text").join(_sent(wanted), "doc_id")

    def read_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"set_id": batch["set_id"], "shingles": sets})

    arrays = write_version(texts.select("set_id", "text").mapInPandas(
        read_sets, "set_id long, shingles array<long>"), spark, "set_shingles")

    def intersect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = [similarity.linked(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))
                    for a, b in zip(batch["x"], batch["y"])]
            yield batch.loc[same, ["a", "b"]]

    both = pairs.join(arrays.toDF("a", "x"), "a").join(arrays.toDF("b", "y"), "b")
    return write_version(both.mapInPandas(intersect, "a long, b long"), spark, "set_links")


def _possible_pairs(pairs: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs (a, b) that their bitmaps don't rule out."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["na"], batch["xa"], batch["nb"], batch["xb"])
            keep = [bool(may_link(similarity, na, xa, np.array([nb]), [xb])[0]) for na, xa, nb, xb in rows]
            yield batch.loc[keep, ["a", "b"]]

    sizes = nodes.select("set_id", "n_shingles", "bits")
    both = pairs.join(sizes.toDF("a", "na", "xa"), "a").join(sizes.toDF("b", "nb", "xb"), "b")
    return both.mapInPandas(compare, "a long, b long")


def _rest_of_tiles(members: DataFrame, components: DataFrame, nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Pairs of sets in a tile that are in different components so far and may be linked.

    Tiles of up to three sets have been compared in full.  Larger ones are cut
    by size into bands and these into blocks, and each pair of blocks is a group
    of its own.  A set also goes to the next band, where it meets only that
    band's own sets.  Bitmaps go only to bands that hold different components.
    """
    spark = members.sparkSession
    found = components.toDF("set_id", "component")
    named = members.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = write_version(named, spark, "tile_components")
    ends = F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("set_id").alias("n")
    open_tiles = named.groupBy("tile").agg(*ends).filter("n > 3 AND lo < hi").select("tile")
    own = similarity.band(F.col("n_shingles"))
    banded = named.join(write_version(open_tiles, spark, "open_tiles"), "tile").select(
        "tile", "set_id", "component", own.alias("own"), F.explode(F.array(own, own + 1)).alias("band"))
    banded = write_version(banded, spark, "tile_bands")
    open_bands = banded.groupBy("tile", "band").agg(*ends, F.max("own").alias("last")).filter("lo < hi AND last = band")
    open_bands = write_version(open_bands.select("tile", "band", "n"), spark, "open_bands")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    rows = banded.join(open_bands, ["tile", "band"]).withColumn("block", F.pmod(F.hash("set_id"), blocks))
    other = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    rows = rows.select("tile", "band", "set_id", "component", "own", "block", other).withColumn(
        "i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")).drop("other")
    rows = rows.join(nodes.select("set_id", "n_shingles", "bits"), "set_id")

    def compare(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in groups:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = (batch[GROUP] == batch[GROUP].iloc[-1]).all(axis=1) if len(batch) else []
            rest = batch[last]
            yield _pairs_in_groups(batch[~last], similarity)
        if rest is not None:
            yield _pairs_in_groups(rest, similarity)

    sorted_rows = rows.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return sorted_rows.mapInPandas(compare, "a long, b long").distinct()


def _pairs_in_groups(rows: pd.DataFrame, similarity: Similarity) -> pd.DataFrame:
    found_a, found_b = [], []
    for (_, band, i, j), group in rows.groupby(GROUP, sort=False):
        ids, component, block, own = (group[c].to_numpy() for c in ("set_id", "component", "block", "own"))
        sizes, bits = group["n_shingles"].to_numpy(), group["bits"].tolist()
        for k in np.flatnonzero(block == i):
            new = (component != component[k]) & ((own == band) | (own[k] == band))
            others = np.flatnonzero(new & ((block == j) if i != j else (ids > ids[k])))
            if len(others):
                hits = others[may_link(similarity, sizes[k], bits[k], sizes[others], [bits[o] for o in others])]
                found_a += [ids[k]] * len(hits)
                found_b += ids[hits].tolist()
    a, b = np.array(found_a, np.int64), np.array(found_b, np.int64)
    return pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def similar_groups(docs: DataFrame, width: int = 3, percent: int = 90) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more; a component is what links
    reach, named by its smallest document.  Case of A-Z is ignored.  Null texts
    and texts without words have no shingles and no links.
    """
    spark, similarity = docs.sparkSession, Similarity(percent)
    sets = write_version(shingle_sets(docs, width, similarity), spark, "shingle_sets")
    in_tiles = sets.select("set_id", "n_shingles", F.explode("tiles").alias("tile"))
    draw = F.xxhash64("tile", "set_id")  # another pair of sets to compare with in each tile
    ends = in_tiles.groupBy("tile").agg(
        F.min_by("set_id", draw).alias("lo"), F.min_by("n_shingles", draw).alias("lo_size"),
        F.max_by("set_id", draw).alias("hi"), F.max_by("n_shingles", draw).alias("hi_size"))
    ends = ends.filter("lo != hi")
    members = in_tiles.join(write_version(ends, spark, "shared_tiles"), "tile").distinct()
    members = write_version(members, spark, "tile_members")
    shared = members.select("set_id").distinct()
    nodes = sets.select("set_id", "n_shingles", "doc_id", "bits").join(
        write_version(shared, spark, "shared_sets"), "set_id").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    nodes = write_version(nodes, spark, "set_nodes")
    size, end_size = F.col("n_shingles"), F.col("end_size")
    with_ends = members.select("set_id", "n_shingles", F.inline(F.array(
        F.struct(F.col("lo").alias("end"), F.col("lo_size").alias("end_size")),
        F.struct(F.col("hi").alias("end"), F.col("hi_size").alias("end_size")))))
    with_ends = with_ends.filter("set_id != end").filter(similarity.linked(F.least(size, end_size), size, end_size)).select(
        F.greatest("set_id", "end").alias("a"), F.least("set_id", "end").alias("b")).distinct()
    links = _exact_links(docs, nodes, _possible_pairs(with_ends, nodes, similarity), width, similarity)
    rest = _rest_of_tiles(members.select("tile", "set_id", "n_shingles"), connected_components(links), nodes, similarity)
    links = links.unionAll(_exact_links(docs, nodes, rest, width, similarity))
    groups = sets.filter("n_shingles > 0").groupBy("n_shingles", "set_id").agg(F.min("doc_id").alias("first_doc"))
    named = groups.join(connected_components(links).toDF("set_id", "component"), "set_id", "left")
    named = write_version(named.withColumn("component", F.coalesce("component", "set_id")), spark, "set_components")
    smallest = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    smallest = write_version(smallest, spark, "component_names")
    named = write_version(named.join(smallest, "component").select("n_shingles", "set_id", "component_id"), spark, "set_groups")
    return sets.select("doc_id", "n_shingles", "set_id").join(named, ["n_shingles", "set_id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id."""
    groups = similar_groups(docs, width, percent)
    copies = write_version(groups.filter("component_id != doc_id").select("doc_id"), docs.sparkSession, "similar_copies")
    return docs.join(_sent(copies), "doc_id", "left_anti").select(*docs.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"))
