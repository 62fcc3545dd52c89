"""Judge documents by rules whose outcomes are kept as bits.

One pass measures every text and evaluates every rule; the ledger stores the
measurements and one integer with a bit per failed rule.  A policy is a named
set of rules, so trying another one, or asking what a single rule removes,
takes bitwise operations on the ledger and no second look at the texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasklens.llm.expressions import let, spaced
from tasklens.sources.tables import read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"

#: A rule's place is its bit; rules are only ever added at the end, so stored ledgers stay valid.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "capitals": "100 * n_capital_words > 30 * n_words",
    "stuttering": "100 * n_echo_words > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
BASE_RULES = ("few_words", "repeated_passages")


@dataclass(frozen=True)
class Policy:
    """A version of what to reject: a document that fails any of ``rules`` goes."""

    name: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = list(RULES)
        return sum(1 << names.index(r) for r in set(self.rules))


POLICIES = {p.name: p for p in (Policy("base", BASE_RULES), Policy("standard", tuple(RULES)))}


def _repeat_words(words: Column, n: Column) -> Column:
    """Words inside 8-word windows that occur twice or more in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        by_hash = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
            return F.array_sort(F.transform(twice, lambda x: x["i"]))

        start = F.struct(F.lit(0).alias("sum"), F.lit(0).alias("end"))
        total = F.aggregate(let(by_hash, repeated), start, lambda a, i: F.struct(
            (a["sum"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("sum"), (i + WINDOW).alias("end")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total["sum"])

    windows = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    return F.when(n <= WINDOW, 0).otherwise(let(windows, covered))


def _measures(text: Column) -> Column:
    def of_words(words: Column) -> Column:
        n = F.size(words)
        capital = F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w)) & (F.length(w) > 1))
        echo = F.filter(words, lambda w, i: w == F.get(words, i - 1))
        return F.struct(
            n.cast("long").alias("n_words"), _repeat_words(words, n).cast("long").alias("n_repeat_words"),
            F.size(capital).cast("long").alias("n_capital_words"), F.size(echo).cast("long").alias("n_echo_words"))

    def of_lines(lines: Column) -> Column:
        n = F.size(lines)
        return F.struct(n.cast("long").alias("n_lines"), (n - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"))

    def of_blanked(blanked: Column) -> Column:
        return F.struct(
            F.length(F.replace(blanked, F.lit(" "), F.lit(""))).cast("long").alias("word_chars"),
            let(F.array_remove(F.split(blanked, " "), ""), of_words).alias("w"))

    symbols = sum(F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit(""))) for c in SYMBOLS)
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(spaced(line)) != "")
    return F.struct(let(spaced(text), of_blanked).alias("b"), let(lines, of_lines).alias("l"), symbols.cast("long").alias("n_symbols"))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``, the bits of failed rules, for every row of ``docs`` (doc_id, text).

    A null text measures as an empty one.
    """
    measured = docs.select("doc_id", let(F.coalesce("text", F.lit("")), _measures).alias("m")).select(
        "doc_id", "m.b.w.*", "m.b.word_chars", "m.l.*", "m.n_symbols")
    bits = [F.when(F.expr(rule), 1 << i).otherwise(0) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, policy: Policy) -> DataFrame:
    """The ledger with ``base_failed`` and the policy's verdict ``kept``."""
    base = F.col("failed").bitwiseAND(POLICIES["base"].mask) != 0
    return ledger.withColumn("base_failed", base).withColumn(
        "kept", ~base & (F.col("failed").bitwiseAND(policy.mask) == 0))


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: how many documents fail it, and how many would stay without it."""
    masks = ledger.groupBy(F.col("failed").bitwiseAND(policy.mask).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    bits = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if r in policy.rules])
    hit = F.col("failed").bitwiseAND(F.col("bit")) != 0
    return masks.select("failed", "n", F.inline(bits)).groupBy("rule").agg(
        F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("n"))), F.lit(0)).alias("n_only_this"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and the standard policy's verdict on every document."""
    return apply_policy(rule_ledger(read_table(spark, data_dir, "documents")), POLICIES["standard"])
