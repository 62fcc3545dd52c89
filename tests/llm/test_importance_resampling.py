import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from corpus_samples import odd_docs, prose

from tasklens.llm import importance_resampling
from tasklens.llm.importance_resampling import resample

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def brute_force(docs, target, percent, max_words, min_words, buckets, seed):
    def runs(text):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]

    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    corpus = Counter(bucket(r) for _, t in docs for r in runs(t)[1])
    wanted = Counter(bucket(r) for t in target for r in runs(t)[1])
    s, t = corpus.total() + buckets, wanted.total() + buckets
    found = []
    for doc_id, text in docs:
        n_words, own = runs(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in map(bucket, own)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        found.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    able = sorted((r for r in found if r[5] >= min_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in found), key=str)


def test_draw_equals_brute_force(spark):
    texts = [prose(10 + 3 * i, i % 7) + (" ÉTÉ été, A1b2 \U0001f600x" if i % 3 else "") for i in range(90)] + [None, "", "...", "Hi"]
    docs, target = list(enumerate(texts)), [prose(200, 2), "été a1B2", None, ""]
    tables = (spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
              spark.createDataFrame([(t,) for t in target], "text string"))
    for max_words, buckets in ((1, 10_000), (3, 50)):
        options = {"percent": 30, "max_words": max_words, "min_words": 20, "buckets": buckets, "seed": 7}
        assert sorted(map(tuple, resample(*tables, **options).collect()), key=str) == brute_force(docs, target, **options)


def test_slices_have_the_features_of_the_whole_batch(monkeypatch):
    texts = pa.array([prose(30, i) + " ÉTÉ" for i in range(40)] + [None, ""])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    whole = np.bincount(importance_resampling.features(texts, 2, 100)[0], minlength=100)
    monkeypatch.setattr(importance_resampling, "SLICE_CHARACTERS", 1000)
    parts = list(importance_resampling._slices([batch]))
    counts = [np.bincount(importance_resampling.features(p["text"], 2, 100)[0], minlength=100) for p in parts]
    assert len(parts) > 5 and (sum(counts) == whole).all()


def test_odd_and_empty_tables(odd_docs):
    found = resample(odd_docs, odd_docs.limit(0), percent=100).collect()
    assert sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]  # the repeated row has a place of its own
    assert {r.doc_id: r.n_features for r in found} == {1: 0, 2: 0, 3: 0, 4: 60, 5: 60, 6: 30_000, 7: 1}
    assert resample(odd_docs.limit(0), odd_docs).count() == 0
    assert all(r.rank is None for r in resample(odd_docs, odd_docs, percent=0).collect())
