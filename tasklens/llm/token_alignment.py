"""Align the tokens of two tokenizers, and count which tokens of one end where tokens of the other do.

Texts are cut before each space that follows another character.  No token of
either tokenizer crosses such a cut, so every distinct stretch of a slice of
texts is aligned once, in Arrow:

* token ids become one flat column, with the stretch that each belongs to;
* cumulative sums of token bytes, restarted in every stretch, give their ends;
* a hash join on (stretch, end) finds the tokens that end together;
* grouped counts of the joined id pairs are partial sums for their slice.

Spark adds up the partial counts.  Totals return to the slices by pair, not by
occurrence, and each slice sums them up for its documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklens.llm.packing import byte_characters
from tasklens.llm.slices import spans
from tasklens.sources.tables import read_table, write_version

#: Characters of text that are aligned at once.
SLICE_CHARACTERS = 2_000_000

#: A last space alone is not cut off, as a piece model reads it as an empty text.
_CUT = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
#: How byte-level vocabularies part a text before they merge: contractions, words, numbers, other signs, blanks.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
_SPACE = "▁"

_SLICES = pa.schema([
    ("slice", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("stretches", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())),
    ("pair_counts", pa.list_(pa.int64())), ("stretch_links", pa.list_(pa.list_(pa.int32())))])
_SLICES_DDL = (
    "slice long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, stretches array<int>, "
    "pairs array<long>, pair_counts array<long>, stretch_links array<array<int>>")
_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
    ("n_best", pa.int64()), ("count_sum", pa.int64()), ("groups_sha256", pa.string())])
_RESULT_DDL = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
               "groups_sha256 string")


class ByteLevelTokenizer:
    """A byte-level tokenizer file whose ids follow the order of its merges; special tokens count as plain text.

    For such a file, ids and merge ranks are the same thing, which allows a
    faster tokenizer than the one it was written for.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of merges")
        to_byte = {c: b for b, c in byte_characters().items()}
        known = {*(i for c, i in model["vocab"].items() if len(c) == 1), *merged}
        ranks = {bytes(map(to_byte.__getitem__, name)): i for name, i in model["vocab"].items() if i in known}
        self.encoding = tiktoken.Encoding("byte_level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        names = {i: name for name, i in ranks.items()}
        self.token_bytes = pa.array([names.get(i, b"") for i in range(max(names) + 1)], pa.binary())

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(s) for s in stretches]


class PieceTokenizer:
    """A sentencepiece model that puts a space before each text and falls back to bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_file=path)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("pieces with a space after other characters can't be aligned stretch by stretch")
        self.token_bytes = pa.array([self._bytes(piece) for piece in pieces], pa.binary())

    @staticmethod
    def _bytes(piece: str) -> bytes:
        byte = _BYTE_PIECE.fullmatch(piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace(_SPACE, " ").encode()

    def encode(self, stretches: list[str]) -> list[list[int]]:
        return self.processor.encode([s[1:] for s in stretches], num_threads=1)  # the model adds the first space itself


@cache
def _tokenizers(path_a: str, path_b: str) -> tuple[ByteLevelTokenizer, PieceTokenizer]:
    return ByteLevelTokenizer(path_a), PieceTokenizer(path_b)


def _token_ends(tokenizer: ByteLevelTokenizer | PieceTokenizer, stretches: pa.Array) -> tuple[pa.Table, pa.Array]:
    """Tokens with their stretch and the byte offset where they end, and which stretches they spell exactly."""
    ids = pa.array(tokenizer.encode(stretches.to_pylist()), pa.list_(pa.int32()))
    flat, parent = pc.list_flatten(ids), pc.list_parent_indices(ids)
    spelled = tokenizer.token_bytes.take(flat)
    exact = pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled), b""), stretches.cast(pa.binary()))
    sums = np.concatenate(([0], np.cumsum(pc.binary_length(spelled).to_numpy())))
    ends = sums[1:] - sums[ids.offsets.to_numpy()[parent.to_numpy()]]
    return pa.table({"stretch": parent, "end": ends, "id": flat}), exact


def align(stretches: pa.Array, path_a: str, path_b: str) -> dict[str, np.ndarray | pa.Array]:
    """Align every string of ``stretches``, each of which begins with a space.

    ``n_a``, ``n_b`` and ``n_groups`` count its tokens and groups, ``groups``
    lists these, and ``pairs`` holds the ids that end together (as
    ``a << 32 | b``), in order, from ``first_pair`` on.  Where the tokens of
    either side don't spell the string, ``exact`` is false and nothing else counts.
    """
    (a, exact_a), (b, exact_b) = (_token_ends(t, stretches) for t in _tokenizers(path_a, path_b))
    exact = pc.and_(exact_a, exact_b)
    a, b = (side.filter(exact.take(side["stretch"])) for side in (a, b))
    a, b = (side.append_column("at", pa.array(np.arange(len(side)))) for side in (a, b))
    links = a.join(b, ["stretch", "end"], join_type="inner", right_suffix="_b", use_threads=False).sort_by("at")

    def groups_of(side: pa.Table, ends: pa.ChunkedArray) -> pa.Array:
        names = side["id"].cast(pa.string()).combine_chunks()
        cuts = np.concatenate(([0], ends.to_numpy() + 1))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), names), ",")

    groups = pc.binary_join_element_wise(groups_of(a, links["at"]), groups_of(b, links["at_b"]), "|")
    n = len(stretches)
    n_groups = np.bincount(links["stretch"].to_numpy(), minlength=n)
    first = np.concatenate(([0], np.cumsum(n_groups)))
    return {
        "exact": exact.to_numpy(zero_copy_only=False), "n_groups": n_groups, "first_pair": first,
        "n_a": np.bincount(a["stretch"].to_numpy(), minlength=n), "n_b": np.bincount(b["stretch"].to_numpy(), minlength=n),
        "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), groups), ";"),
        "pairs": links["id"].to_numpy().astype(np.int64) << 32 | links["id_b"].to_numpy()}


def _slice_rows(number: int, doc_ids: pa.Array, texts: list[str | None], path_a: str, path_b: str) -> pa.RecordBatch:
    """One row per document; the first one also carries what the slice knows of pairs and stretches."""
    cut = [_CUT.split(" " + text) if text else [] for text in texts]
    first = np.concatenate(([0], np.cumsum([len(c) for c in cut])))
    coded = pa.array([s for c in cut for s in c], pa.string()).dictionary_encode()
    of, found = coded.indices.to_numpy(), align(coded.dictionary, path_a, path_b)

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values[of])))
        return sums[first[1:]] - sums[first[:-1]]

    whole = (total(~found["exact"]) == 0) & (np.diff(first) > 0)
    groups = found["groups"].to_pylist()
    digests = [hashlib.sha256(";".join(map(groups.__getitem__, of[i:j])).encode()).hexdigest() if ok else ""
               for i, j, ok in zip(first[:-1], first[1:], whole)]
    times = np.bincount(of[np.repeat(whole, np.diff(first))], minlength=len(coded.dictionary))
    pairs = pa.table({"pair": found["pairs"], "n": np.repeat(times, found["n_groups"])})
    counts = pairs.group_by("pair", use_threads=False).aggregate([("n", "sum")])
    positions = pc.index_in(pa.array(found["pairs"]), counts["pair"].combine_chunks())
    stretch_links = pa.ListArray.from_arrays(pa.array(found["first_pair"], pa.int32()), positions)
    kept = pa.ListArray.from_arrays(pa.array(first, pa.int32()), coded.indices)
    rest = [None] * (len(texts) - 1)

    def on_first(values: pa.Array | pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
        values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        one = pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        return pa.concat_arrays([one, pa.array(rest, pa.list_(kind))])

    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(texts), number)), doc_ids, *(pa.array(np.where(whole, total(found[c]), 0)) for c in ("n_a", "n_b", "n_groups")),
        pa.array(digests, pa.string()), pc.if_else(pa.array(whole), kept, pa.scalar([], kept.type)),
        on_first(counts["pair"], pa.int64()), on_first(counts["n_sum"], pa.int64()),
        on_first(stretch_links, pa.list_(pa.int32()))], schema=_SLICES)


def _sum_counts(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of the pairs of one slice for each of its documents."""
    links = next(v for v in docs["stretch_links"] if v.is_valid).values
    count, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    at = pairs["position"].to_numpy()
    count[at], best[at] = pairs["n"].to_numpy(), pairs["is_best"].to_numpy()
    flat, offsets = links.flatten().to_numpy(), links.offsets.to_numpy()
    offsets = offsets - offsets[0]
    stretches = docs["stretches"].combine_chunks()
    of, first = stretches.flatten().to_numpy(), np.concatenate(([0], np.cumsum(pc.list_value_length(stretches).to_numpy())))

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values[flat])))
        sums = np.concatenate(([0], np.cumsum((sums[offsets[1:]] - sums[offsets[:-1]])[of])))
        return sums[first[1:]] - sums[first[:-1]]

    return pa.table([docs["doc_id"], docs["n_a"], docs["n_b"], docs["n_groups"], docs["n_groups"],
                     total(best), total(count), docs["groups_sha256"]], schema=_RESULT)


def aligned_slices(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Align ``docs`` (doc_id, text) slice by slice, and write what was found."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start, end in spans(pc.fill_null(pc.utf8_length(batch["text"]), 0).to_pylist(), SLICE_CHARACTERS):
                part = batch.slice(start, end - start)
                yield _slice_rows(number, part["doc_id"], part["text"].to_pylist(), path_a, path_b)
                number += 1

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return write_version(ids.mapInArrow(read, _SLICES_DDL), docs.sparkSession, "aligned_slices")


def pair_totals(slices: DataFrame) -> DataFrame:
    """Ids ``a`` and ``b`` that end together, how often (``n``), and whether no other ``a`` does so more often with ``b``."""
    pairs = slices.select(F.inline(F.arrays_zip("pairs", "pair_counts")))
    pairs = pairs.groupBy(F.col("pairs").alias("pair")).agg(F.sum("pair_counts").alias("n")).filter("n > 0")
    a, b = F.shiftright("pair", 32).cast("int"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int")
    most = F.max("n").over(Window.partitionBy("b"))
    return pairs.select("pair", a.alias("a"), b.alias("b"), "n").withColumn("is_best", F.col("n") == most)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Tokens, groups and links of two tokenizers for every row of ``docs`` (doc_id, text).

    ``path_a`` is a byte-level tokenizer file, ``path_b`` a sentencepiece model;
    both must exist on every executor.  Each text is read with a space before
    it.  Where tokens of both end at the same byte, the last ones are linked
    and a group ends.  ``n_best`` counts the links whose id pair is the most
    frequent one of its second id, ties included, and ``count_sum`` adds up the
    frequencies of all linked pairs.

    Null and empty texts have no tokens, nor have texts that either tokenizer
    does not give back byte for byte: their numbers are 0 and their digest is
    empty.  Repeated rows count each; an empty table gives an empty result.
    """
    slices = aligned_slices(docs, path_a, path_b)
    totals = write_version(pair_totals(slices), docs.sparkSession, "token_pairs")
    pairs = slices.filter("pairs IS NOT NULL").select(
        F.col("slice").alias("in_slice"), F.posexplode("pairs").alias("position", "pair"))
    pairs = pairs.join(totals.select("pair", "n", "is_best"), "pair", "left").select(
        "in_slice", "position", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("is_best", F.lit(False)).cast("long").alias("is_best"))
    found = slices.drop("pairs", "pair_counts").groupBy("slice").cogroup(pairs.groupBy("in_slice"))
    return found.applyInArrow(_sum_counts, _RESULT_DDL)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of a byte-level and a sentencepiece vocabulary from the folder TOKENIZER_DIR over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
