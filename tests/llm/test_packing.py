import random
from collections import Counter

from corpus_samples import odd_docs

from tasklens.llm import packing


def test_plan_uses_every_piece_once_and_fills_sequences():
    random.seed(3)
    counts = Counter(min(4096, int(random.lognormvariate(6, 1.3)) + 1) for _ in range(50_000))
    plan, used = packing.plan_sequences(counts), Counter()
    for lengths, times in plan:
        assert times > 0 and sum(lengths) <= 4096
        for n in lengths:
            used[n] += times
    assert used == counts
    assert sum(t for _, t in plan) <= -(-sum(n * k for n, k in counts.items()) // 4096) + 1


def test_exact_fillings_are_found():
    assert packing.plan_sequences({60: 2, 40: 2, 50: 2}, 100) == [([60, 40], 2), ([50, 50], 1)]
    assert packing.plan_sequences({70: 1, 10: 3}, 100) == [([70, 10, 10, 10], 1)]
    assert packing.plan_sequences({}, 100) == []


def test_packed_ids_are_the_documents(spark, odd_docs):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    placed = packing.pack_documents(odd_docs, path, capacity=128, with_ids=True).cache()
    packed = {r.sequence_id: r.ids for r in packing.packed_sequences(placed).collect()}
    assert max(map(len, packed.values())) <= 128
    docs = {}
    for r in placed.orderBy("doc_id", "piece").collect():
        assert packed[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        docs.setdefault(r.doc_id, []).append(r)
    placed.unpersist()
    tokenizer = Tokenizer.from_file(path)
    for r in odd_docs.filter("doc_id != 5").collect():
        got = [i for p in docs[r.doc_id] for i in p.ids]
        assert got == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, packing.END_ID]
    assert sum(r.length for r in docs[5]) == 2 * sum(r.length for r in docs[4])


def test_no_documents_give_no_pieces(odd_docs):
    assert packing.pack_documents(odd_docs.limit(0), packing.default_tokenizer()).count() == 0
