"""Delete runs of lines that an earlier document, or an earlier place, already has.

Every document is a sequence of line names.  Prefix doubling names longer
runs: the name of the ``2k`` lines from a line on comes from the names of the
``k`` lines there and the ``k`` lines after, so ``log2(min_words)`` rounds name
every run length that is needed, and two names of overlapping halves name any
length between.  Suffixes that agree for at least ``min_words`` words form one
interval of the suffix order; such an interval with two or more members is a
repeated run, and all members but the first are copies.  Neighbouring copies
of neighbouring originals join to maximal runs, which are deleted.

Names are 64-bit hashes, so the rounds need no sorting and stay in the row of
the document; only the intervals are built by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklens.llm.expressions import let, words_of
from tasklens.sources.tables import read_table, write_version

MIN_WORDS = 50
INTERVAL = ["name", "n_lines", "n_words"]


def _named_lines(text: Column) -> Column:
    """Position, name and word count of every line with a word."""
    lines = F.transform(F.split(text, "\n"), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(F.trim(line)).alias("name"), F.size(words_of(line)).alias("words")))
    return F.filter(lines, lambda x: x["words"] > 0)


def _shortest(words: Column, min_words: int) -> Column:
    """How many of the first counts in ``words`` reach ``min_words`` together, and their sum."""
    start = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
    return F.aggregate(words, start, lambda a, n: F.when(a["words"] >= min_words, a).otherwise(
        F.struct((a["lines"] + 1).alias("lines"), (a["words"] + n).alias("words"))))


def _runs(lines: Column, min_words: int) -> Column:
    """The shortest runs of ``min_words`` words that start or end at each line, with their names.

    Every line of a longer repeated run is in one of these, so they suffice
    to find it.
    """
    levels = min_words.bit_length()

    def from_names(names: list[Column]) -> Column:
        if len(names) < levels:
            half = 1 << (len(names) - 1)
            longer = F.transform(names[-1], lambda x, i: F.xxhash64(x, F.get(names[-1], i + half)))
            return let(longer, lambda bound: from_names([*names, bound]))
        return let(F.array(*names), run_structs)

    def run_structs(names: Column) -> Column:
        def run(first: Column, found: Column) -> Column:
            level = F.length(F.bin(found["lines"])) - 1
            half = F.element_at(F.array(*[F.lit(1 << k) for k in range(levels)]), level + 1)
            own = F.get(names, level)
            name = F.xxhash64(F.get(own, first), F.get(own, first + found["lines"] - half))
            return F.struct(
                first.cast("int").alias("first"), found["lines"].alias("n_lines"), found["words"].alias("n_words"),
                F.get(lines, first)["at"].alias("from_line"),
                F.get(lines, first + found["lines"] - 1)["at"].alias("to_line"), name.alias("name"))

        def at_line(_: Column, i: Column) -> Column:
            ahead = F.transform(F.slice(lines, i + 1, min_words), lambda x: x["words"])
            low = F.greatest(i + 1 - min_words, F.lit(0))
            behind = F.reverse(F.transform(F.slice(lines, low + 1, i + 1 - low), lambda x: x["words"]))
            return F.array(
                let(_shortest(ahead, min_words), lambda f: F.when(f["words"] >= min_words, run(i, f))),
                let(_shortest(behind, min_words), lambda f: F.when(f["words"] >= min_words, run(i + 1 - f["lines"], f))))

        return F.array_distinct(F.filter(F.flatten(F.transform(lines, at_line)), lambda x: x.isNotNull()))

    return let(F.transform(lines, lambda x: x["name"]), lambda names: from_names([names]))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Maximal line runs of ``docs`` (doc_id, text) that repeat an earlier place.

    One row per run: ``doc_id``, ``from_line`` and ``to_line`` (from 0,
    inclusive), and ``source_id``, the document that has it first.  Documents
    rank by id, lines by position.  Blank lines are passed over, and outer
    spaces of a line do not count.  Runs under ``min_words`` words stay.
    """
    spark = docs.sparkSession
    # The outer form keeps the optimizer from naming all runs once more to test for texts without any.
    runs = docs.filter(F.col("text").isNotNull()).select("doc_id", F.inline_outer(
        let(_named_lines(F.col("text")), lambda lines: _runs(lines, min_words))))
    runs = write_version(runs.filter(F.col("name").isNotNull()), spark, "line_runs")
    place = F.struct("doc_id", "first")
    intervals = runs.groupBy(*INTERVAL).agg(F.min(place).alias("source"), F.max(place).alias("last"))
    intervals = write_version(intervals.filter("last > source").drop("last"), spark, "line_intervals")
    copies = runs.join(intervals, INTERVAL).filter(place > F.col("source")).select(
        "doc_id", "first", "n_lines", "from_line", "to_line", F.col("source.doc_id").alias("source_id"),
        (F.col("source.first") - F.col("first")).alias("shift"))
    same = ["doc_id", "source_id", "shift"]
    order = Window.partitionBy(*same).orderBy("first", "n_lines")
    reached = F.max(F.col("first") + F.col("n_lines")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reached, 0).otherwise(1)
    joined = copies.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order))
    return joined.groupBy(*same, "run").agg(
        F.min("from_line").alias("from_line"), F.max("to_line").alias("to_line")).drop("shift", "run")


def dedup_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated runs deleted from ``text``, and ``n_removed`` lines.

    Texts without a copy stay as they are, null and empty ones too.  Rows
    that share an id count as one document.  Other columns pass through.
    """
    gone = repeated_runs(docs, min_words).select("doc_id", F.explode(F.sequence("from_line", "to_line")).alias("line"))
    removed = gone.groupBy("doc_id").agg(F.collect_set("line").alias("_removed"))

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_removed"))
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), rest))
    out = docs.drop("n_removed").join(removed, "doc_id", "left").withColumn("text", text)
    return out.withColumn("n_removed", F.coalesce(F.size("_removed"), F.lit(0))).select(*docs.drop("n_removed").columns, "n_removed")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line runs that an earlier one has."""
    return dedup_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
