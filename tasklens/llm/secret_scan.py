"""Find leaked credentials, with a random forest that sorts out false positives.

Long words are candidates, and so are long values between the quotes, commas
and brackets of a word, as in JSON without blanks.  A forest trained on labelled
findings judges each by its length, its characters, its changes between
letters, digits and case, how much of it is made of dictionary syllables, the
path of its document, and the words next to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasklens.llm.expressions import let, words_of
from tasklens.sources.tables import write_version

MIN_LENGTH = 12
QUOTES = "\"'`,;()[]{}<>#*$%&!"
#: Values within a word, and the marks that assign them.
PARTS = r"""[^"'`=:,;(){}<>\[\]]+|[=:]+"""
#: Words that name a credential, and words that name harmless identifiers.
SECRET_WORDS = "token|secret|passw|pwd|api_?key|auth|credential|private|access_?key"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|uuid|guid|version|card|phone|order|hash|build|revision"
#: Paths whose credentials are usually made up.
EXAMPLE_PATHS = "test|example|sample|fixture|mock|demo"
FEATURES = ["length", "digits", "capitals", "foreign", "changes", "distinct", "dictionary", "example_path", "assigned",
            "secret_before", "harmless_before", "secret_after"]


def candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Candidate words of ``docs`` (doc_id, text and a path column) with their surroundings.

    One row per candidate: ``position`` among the words, ``part`` within the
    word, ``value`` without quotes, the three words or parts ``before`` and the
    word ``after`` it.  A word without a long part is a candidate as a whole.
    """

    def last_three(items: Column, end: Column) -> Column:
        return F.slice(items, F.greatest(end - 2, F.lit(1)), F.least(end, F.lit(3)))

    def long_values(words: Column, position: Column, parts: Column) -> Column:
        numbered = F.transform(parts, lambda p, k: F.struct(k.alias("part"), _bare(p).alias("value")))
        return F.transform(F.filter(numbered, lambda v: F.length(v["value"]) >= MIN_LENGTH), lambda v: F.struct(
            position.alias("position"), v["part"].alias("part"), v["value"].alias("value"),
            let(F.concat(last_three(words, position), last_three(parts, v["part"])),
                lambda near: F.array_join(last_three(near, F.size(near)), " ")).alias("before"),
            F.when(v["part"] + 1 < F.size(parts), "").otherwise(F.coalesce(F.get(words, position + 1), F.lit(""))).alias("after")))

    def near_long_words(words: Column) -> Column:
        long_words = F.filter(F.transform(words, lambda w, i: F.struct(i.alias("position"), w.alias("word"))),
                              lambda x: F.length(x["word"]) >= MIN_LENGTH)
        return F.flatten(F.transform(long_words, lambda x: let(
            _parts(x["word"]), lambda parts: long_values(words, x["position"], parts))))

    # The outer form keeps the optimizer from computing the array twice to test if it is empty.
    found = docs.select("doc_id", F.coalesce(F.col(path), F.lit("")).alias("path"),
                        F.inline_outer(let(words_of(F.col("text")), near_long_words)))
    return found.filter(F.col("value").isNotNull())


def _bare(value: Column) -> Column:
    return F.btrim(value, F.lit(QUOTES))


def _parts(word: Column) -> Column:
    return let(F.regexp_extract_all(word, F.lit(PARTS), F.lit(0)), lambda parts: F.when(
        F.exists(parts, lambda p: F.length(_bare(p)) >= MIN_LENGTH), parts).otherwise(F.array(word)))


def common_syllables(texts: DataFrame, n: int = 500) -> list[str]:
    """The ``n`` most frequent three-letter pieces of the words in column ``text``: a dictionary for any language."""
    words = texts.select(F.explode(words_of(F.lower("text"))).alias("word")).filter(~F.col("word").rlike("[0-9]"))
    counts = words.groupBy("word").count().select("count", F.explode(_pieces(F.col("word"))).alias("piece"))
    top = counts.filter(F.length("piece") == 3).groupBy("piece").agg(F.sum("count").alias("n"))
    return [r["piece"] for r in top.orderBy(F.desc("n"), "piece").limit(n).collect()]


def _pieces(word: Column) -> Column:
    """All runs of three characters, in time linear in the length."""
    return F.regexp_extract_all(word, F.lit("(?s)(?=(.{3}))"), F.lit(1))


def _features(found: DataFrame, syllables: list[str]) -> DataFrame:
    value, n = F.col("value"), F.length("value").cast("double")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]", "a"), "[A-Z]", "A"), "[0-9]", "0")
    runs = F.length(F.regexp_replace(classes, r"(.)\1+", "$1"))
    known = let(F.array_distinct(_pieces(F.lower(value))), lambda pieces: F.size(
        F.filter(pieces, lambda p: p.isin(syllables))) / F.greatest(F.size(pieces), F.lit(1)))
    before, after = F.lower("before"), F.lower("after")
    flag = lambda test: test.cast("double")
    columns = [
        n, F.length(F.regexp_replace(value, "[^0-9]", "")) / n, F.length(F.regexp_replace(value, "[^A-Z]", "")) / n,
        F.length(F.regexp_replace(value, "[ -~]", "")) / n, runs / n, F.size(F.array_distinct(F.split(value, ""))) / n,
        known,
        flag(F.lower("path").rlike(EXAMPLE_PATHS)), flag(F.trim("before").rlike("[=:]$")),
        flag(before.rlike(SECRET_WORDS)), flag(before.rlike(HARMLESS_WORDS)), flag(after.rlike(SECRET_WORDS))]
    measured = found.withColumns(dict(zip(FEATURES, columns)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(measured)


@dataclass
class SecretModel:
    forest: RandomForestClassificationModel
    syllables: list[str]


def train(findings: DataFrame, syllables: list[str], trees: int = 40, seed: int = 7) -> SecretModel:
    """Learn from ``findings``: the columns of ``candidates`` and ``label``, 1 for a real secret."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed)
    labelled = _features(findings, syllables).select("features", F.col("label").cast("double").alias("label"))
    return SecretModel(forest.fit(write_version(labelled, findings.sparkSession, "secret_findings")), syllables)


def scan_secrets(docs: DataFrame, model: SecretModel, path: str = "source") -> DataFrame:
    """Secrets in ``docs``: document, word position, part of the word, length, a masked value and the forest's probability.

    Null and empty texts have none; a null path counts as empty.
    """
    judged = model.forest.transform(_features(candidates(docs, path), model.syllables))
    score = vector_to_array("probability")[1]
    masked = F.concat(F.substring("value", 1, 4), F.lit("..."))
    return judged.withColumn("score", score).filter("score >= 0.5").select(
        "doc_id", "position", "part", F.length("value").alias("length"), masked.alias("masked"), "score")
