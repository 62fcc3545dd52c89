import itertools
import random

from corpus_samples import odd_docs, text

from tasklens.llm import jaccard_join as jj


def test_groups_match_comparing_all_pairs(spark, text):
    random.seed(5)
    texts = []
    for base in range(6):
        words = text(120, base).split()
        for _ in range(12):
            edited = [w if random.random() > 0.008 else f"new{random.random()}" for w in words]
            texts.append(" ".join(edited).upper() if random.random() < 0.3 else " ".join(edited))
    texts += ["one two", "One two", "one", "", None, "a b c d e f g h i j k", "b c d e f g h i j k"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jj.similar_groups(docs).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert len(set(root)) > 12


def test_one_document_of_each_group_stays(odd_docs):
    kept = jj.drop_similar(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3, 4, 6, 7]
    assert jj.drop_similar(odd_docs.limit(0)).count() == 0
