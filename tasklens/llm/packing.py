"""Pack tokenized documents into fixed-length training sequences.

Every document becomes token ids plus one end id.  Only documents longer than
a sequence are cut.  Which lengths share a sequence is planned on the
histogram of piece lengths alone, which has at most ``capacity`` entries
however large the corpus is:

* the longest waiting length is taken, and its gap is filled exactly by one
  piece, else by a pair, else by a triple of waiting lengths, looked up in bit
  sets of the available lengths;
* a combination is repeated as often as the counts of its lengths allow, so
  each step uses up a length and the plan stays small;
* where no exact filling exists, the longest piece that fits goes in.

Pieces then find their place by their rank among the pieces of their length.
Ranks come from hash buckets within a length, so one very common length is
numbered by many tasks.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklens.sources.tables import read_table, write_version

CAPACITY = 4096
END_ID = 1
RANK_BUCKETS = 512
#: Bytes that each Python worker may take to remember words and their ids.
MEMO_BYTES = 40_000_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_WITH_IDS = PIECES + ", ids array<int>"

#: Latin letters, optionally followed by one common punctuation mark.
_PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _WordIds(dict):
    """Token ids of space-separated words as little-endian bytes, remembered up to a fixed size.

    No token crosses a space, so a text's ids are those of its words joined.
    Plain words skip the tokenizer's normalizing steps, which change nothing
    in them but their case; all others take the full way.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.characters, self.size = byte_characters(), 0

    def __missing__(self, word: str) -> bytes:
        if plain := _PLAIN_WORD.fullmatch(word):
            ids = []
            for part in filter(None, plain.groups()):
                symbols = "".join(map(self.characters.__getitem__, part.lower().encode()))
                ids += [t.id for t in self.tokenizer.model.tokenize(symbols)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        self.size += sys.getsizeof(word) + sys.getsizeof(found)
        if self.size > MEMO_BYTES:
            self.clear()
            self.size = 0
        self[word] = found
        return found


@cache
def _word_ids(path: str) -> _WordIds:
    """One memory of words for all tasks that a Python worker runs."""
    return _WordIds(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut only what is longer than ``capacity``.

    One row per piece: its number, where it starts among the document's ids,
    its length, and the CRC-32 of its ids as little-endian 32-bit numbers.  A
    null or empty text is one piece that holds the end id alone.  ``with_ids``
    adds the ids themselves.  ``tokenizer_path`` must exist on every executor.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _word_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                parts = (text or "").replace("\n", " ").split(" ")
                data = b"".join(map(words.__getitem__, parts)) + end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    ids = data[at : at + 4 * capacity]
                    row = (doc_id, piece, at // 4, len(ids) // 4, zlib.crc32(ids))
                    rows.append((*row, np.frombuffer(ids, "<u4").astype("int32")) if with_ids else row)
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES_WITH_IDS if with_ids else PIECES)


def _bits(mask: int) -> int:
    """The highest set bit, as a length; 0 if there is none."""
    return mask.bit_length() - 1 if mask > 0 else 0


class _Waiting:
    """Counts of the waiting lengths, with bit sets that answer which sums of them exist."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity, self.counts = capacity, dict(counts)
        self.up = sum(1 << n for n in counts)  # bit n: length n waits
        self.down = sum(1 << (capacity - n) for n in counts)  # the same, mirrored

    def take(self, lengths: list[int]) -> int:
        """Remove ``lengths`` together as often as their counts allow; return how often."""
        need = Counter(lengths)
        times = min(self.counts[n] // k for n, k in need.items())
        for n, k in need.items():
            self.counts[n] -= k * times
            if not self.counts[n]:
                self.up &= ~(1 << n)
                self.down &= ~(1 << (self.capacity - n))
        return times

    def enough(self, lengths: list[int]) -> bool:
        return all(self.counts.get(n, 0) >= k for n, k in Counter(lengths).items())

    def pair(self, gap: int, taken: list[int]) -> list[int]:
        """Two waiting lengths with the sum ``gap``, the longest possible first."""
        both = self.up & (self.down >> (self.capacity - gap)) & ((1 << gap) - 1)
        while a := _bits(both):
            if self.enough([*taken, a, gap - a]):
                return [a, gap - a]
            both &= ~(1 << a)
            both &= ~(1 << (gap - a))
        return []

    def exact(self, gap: int, taken: list[int]) -> list[int]:
        """One, two or three waiting lengths with the sum ``gap``."""
        if self.enough([*taken, gap]):
            return [gap]
        if found := self.pair(gap, taken):
            return found
        rest = self.up & ((1 << gap) - 1)
        while 3 * (c := _bits(rest)) >= gap and c:  # the longest of three is a third at least
            if self.enough([*taken, c]) and (found := self.pair(gap - c, [*taken, c])):
                return [c, *found]
            rest &= ~(1 << c)
        return []

    def longest(self, gap: int, taken: list[int]) -> int:
        rest = self.up & ((1 << (gap + 1)) - 1)
        while (n := _bits(rest)) and not self.enough([*taken, n]):
            rest &= ~(1 << n)
        return n


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Combinations of piece lengths, each with how many sequences hold it.

    ``counts`` has the number of pieces by length (1 to ``capacity``).
    """
    waiting, plan = _Waiting(counts, capacity), []
    while first := _bits(waiting.up):
        lengths, gap = [first], capacity - first
        while gap:
            if found := waiting.exact(gap, lengths):
                lengths += found
                break
            if not (best := waiting.longest(gap, lengths)):
                break
            lengths.append(best)
            gap -= best
        plan.append((lengths, waiting.take(lengths)))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """The plan as runs of ranks: pieces ``length``, ``rank`` and on go to ``sequence`` and on, at ``offset``."""
    used, rows, sequence = Counter(), [], 0
    for lengths, times in plan:
        repeated, offset = Counter(lengths), 0
        for length, k in repeated.items():
            for _ in range(k):
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
        sequence += times
    rows.sort()
    return dict(zip(("length", "rank", "sequence", "offset"), np.array(rows, "int64").reshape(-1, 4).T))


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; ``pieces`` must be a stored table.

    Pieces in a sequence lie side by side from offset 0.  Equal lengths are
    ranked by hash bucket, then document and piece, so the result is the same
    on every run.
    """
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)))
    sizes = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = keyed.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_bucket", "_before")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = places["length"] << 48 | places["rank"]
        for batch in batches:
            rank = batch.pop("_rank").to_numpy("int64")
            at = np.searchsorted(run, batch["length"].to_numpy("int64") << 48 | rank, "right") - 1
            yield batch.assign(sequence_id=places["sequence"][at] + rank - places["rank"][at], offset=places["offset"][at])

    return ranked.select(*pieces.columns, "_rank").mapInPandas(look_up, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from placed pieces with ``ids``; a sequence has ``capacity`` ids at most."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    return placed.groupBy("sequence_id").agg(F.flatten(parts).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize, cut and place ``docs`` (doc_id, text); other columns are ignored.

    Repeated rows are packed each; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    return place_pieces(write_version(token_pieces(docs, tokenizer_path, capacity, with_ids), spark, "pieces"), capacity)


def default_tokenizer() -> str:
    """The lower-case word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies among sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
