"""Identify the language of texts with a Bloom filter that answers for all languages at once.

Training counts the four-byte n-grams of a labelled sample and keeps each
language's most frequent ones.  They go into one bit-sliced filter: a slot
holds a bitmask with one bit per language (in planes of 64), and the AND of an n-gram's slots
is the set of all languages that (seem to) contain it.  A text gets the number
of its n-grams in each language, corrected for the filter's false positives;
the language with most wins, and its share of the n-grams is the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasklens.llm.slices import spans
from tasklens.sources.tables import read_table

UNDETERMINED = "und"
PLANE_BITS = 64
SLOT_BITS = 20
PROBES = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

#: Characters of training text whose n-grams are counted at once.
SLICE_CHARACTERS = 2_000_000
#: a-z and all bytes of non-ASCII characters stay; everything else parts words.
_CLASSES = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def ngrams(text: str) -> np.ndarray:
    """All four-byte windows of the lower-cased words of ``text``, as 32-bit numbers."""
    data = _CLASSES[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    blank = data == 32
    data = data[~blank | np.concatenate(([True], ~blank[:-1]))].astype(np.uint32)
    if len(data) < 4:
        return np.empty(0, np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(p) ^ grams >> np.uint32(15)) * np.uint32(p) >> np.uint32(32 - SLOT_BITS) for p in PROBES]


@dataclass
class LanguageModel:
    languages: list[str]  # bit i of a mask in plane p stands for languages[PLANE_BITS * p + i]
    planes: list[np.ndarray]

    def __post_init__(self):
        fill = [np.mean(self.planes[i // PLANE_BITS] >> i % PLANE_BITS & 1) for i in range(len(self.languages))]
        self.false_positives = np.array(fill) ** len(PROBES)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the share of n-grams it explains; ``und`` and 0 without a letter or a known language."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        grams = ngrams(text)
        if not len(grams):
            return self.languages[0], 0.5  # a single letter tells nothing
        slots = _slots(grams)
        hits = np.concatenate([self._hits(p, slots) for p in range(len(self.planes))])
        share = (hits / len(grams) - self.false_positives) / (1 - self.false_positives)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))

    def _hits(self, plane: int, slots: list[np.ndarray]) -> np.ndarray:
        """How many n-grams each language of a plane has."""
        first, *more = (self.planes[plane][s] for s in slots)
        for found in more:
            first = first & found
        masks, times = np.unique(first, return_counts=True) if first.dtype != np.uint8 else (
            np.arange(256, dtype=np.uint8), np.bincount(first, minlength=256))
        n = min(PLANE_BITS, len(self.languages) - PLANE_BITS * plane)
        return np.array([times[masks >> masks.dtype.type(i) & masks.dtype.type(1) == 1].sum() for i in range(n)])


def train(labelled: DataFrame, max_documents: int = 20_000, ngrams_per_language: int = 30_000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without a language teach nothing.

    At most about ``max_documents`` documents of each language are read, chosen
    by a hash of their id, so a rare language teaches with all it has.  At most
    ``ngrams_per_language`` n-grams of each language reach the driver.  Languages are numbered by how often they occur, so that a text
    that no filter knows gets the most common one.  A filter takes 8 MB for
    every 64 languages.  Without labelled rows the model knows no language.
    """
    known = labelled.filter(F.col("lang").isNotNull() & (F.col("lang") != UNDETERMINED))
    sizes = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not sizes:
        return LanguageModel([], [])
    languages = [r["lang"] for r in sizes]
    totals = labelled.sparkSession.createDataFrame(
        [(i, *r) for i, r in enumerate(sizes)], "number int, lang string, total long")
    sample = known.select("doc_id", "text", "lang").join(F.broadcast(totals), "lang").filter(
        F.pmod(F.xxhash64("doc_id", F.lit("language sample")), F.col("total")) < max_documents)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for number, texts in batch.dropna().groupby("number")["text"]:
                texts = texts.tolist()
                for start, end in spans(map(len, texts), SLICE_CHARACTERS):
                    found, times = np.unique(np.concatenate([ngrams(t) for t in texts[start:end]]), return_counts=True)
                    yield pd.DataFrame({"number": number, "gram": found.astype("int64"), "n": times})

    counts = sample.select("number", "text").mapInPandas(count, "number int, gram long, n long")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("n"), "gram"))
    frequent = counts.groupBy("number", "gram").agg(F.sum("n").alias("n")).filter("n > 1").withColumn("rank", rank)
    top = frequent.filter(F.col("rank") <= ngrams_per_language).select("number", "gram").toPandas()
    kind = np.uint8 if len(languages) <= 8 else np.uint64
    planes = [np.zeros(1 << SLOT_BITS, kind) for _ in range(0, len(languages), PLANE_BITS)]
    for number, grams in top.groupby("number")["gram"]:
        plane, bit = divmod(int(number), PLANE_BITS)
        for at in _slots(grams.to_numpy("uint32")):
            planes[plane][at] |= kind(1 << bit)
    return LanguageModel(languages, planes)


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct; ``und`` if it is null or has no letter."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.2) -> DataFrame:
    """The rows of ``docs`` in a language of the model; texts without letters and foreign ones go.

    A model that knows no language cannot call a text foreign: then all texts with letters stay.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_of(F.col("text"), model)
    return docs.filter((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a known one."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")
