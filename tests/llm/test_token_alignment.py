import hashlib
import os
import re
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from corpus_samples import odd_docs, prose

from tasklens.llm import token_alignment
from tasklens.llm.packing import byte_characters
from tasklens.llm.slices import spans

FOLDER = os.environ["TOKENIZER_DIR"]
PATH_A, PATH_B = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def brute_force(rows):
    """The same figures from whole texts, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(PATH_A), SentencePieceProcessor(model_file=PATH_B)
    a.encode_special_tokens = True
    to_byte = {c: i for i, c in byte_characters().items()}

    def piece_bytes(i):
        piece = b.id_to_piece(i)
        byte = re.fullmatch(r"<0x(..)>", piece)
        return bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode()

    found = []
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(to_byte[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [piece_bytes(i) for i in ids_b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            found.append((doc_id, 0, 0, [], ""))
            continue
        ends_a, ends_b = ({end: i for i, end in enumerate(accumulate(map(len, side)))} for side in (bytes_a, bytes_b))
        links, groups, last = [], [], (0, 0)
        for end in sorted(ends_a.keys() & ends_b.keys()):
            i, j = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, ids_a[last[0] : i])) + "|" + ",".join(map(str, ids_b[last[1] : j])))
            links.append((ids_a[i - 1], ids_b[j - 1]))
            last = i, j
        found.append((doc_id, len(ids_a), len(ids_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(link for *_, links, _ in found for link in links)
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(best.get(j, 0), n)
    return sorted((doc_id, n_a, n_b, len(links), len(links), sum(counts[x] == best[x[1]] for x in links),
                   sum(counts[x] for x in links), digest) for doc_id, n_a, n_b, links, digest in found)


def test_alignment_equals_brute_force(spark):
    # texts made up to hold odd spaces, special tokens, emoji, and characters that a model may change
    texts = [None, "", " ", "  two  spaces ", "tab\tand\nline \n end　wide", "<|endoftext|> <s> </s> ok", "a▁b",
             "été \U0001f600\U0001f469‍\U0001f4bb x", "It's 12345 o'clock...", "\r\n\r\n  x", "\x00 \x85 \x1f y",
             "word " * 40, "word " * 40, prose(50)]
    rows = list(enumerate(texts)) + [(13, prose(50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = token_alignment.align_documents(docs, PATH_A, PATH_B)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_slices_of_a_batch_are_aligned_like_their_own_tables():
    ids, texts = pa.array(range(30), pa.int64()), pa.array([prose(20, i) + " été" for i in range(30)])
    part = pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"]).slice(11, 7)
    rows = token_alignment._slice_rows(0, part["doc_id"], part["text"].to_pylist(), PATH_A, PATH_B).to_pylist()
    expected = brute_force([(i, texts[i].as_py()) for i in range(11, 18)])
    assert [(r["doc_id"], r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"]) for r in rows] == [
        (*e[:4], e[-1]) for e in expected]


def test_odd_and_empty_tables(odd_docs):
    found = token_alignment.align_documents(odd_docs, PATH_A, PATH_B).orderBy("doc_id").collect()
    rows = [tuple(r) for r in found]
    assert rows == brute_force([(r.doc_id, r.text) for r in odd_docs.collect()])
    assert token_alignment.align_documents(odd_docs.limit(0), PATH_A, PATH_B).count() == 0


def test_spans_hold_every_row_once():
    assert list(spans([3, 3, 3, 20, 1, 0], 6)) == [(0, 2), (2, 3), (3, 4), (4, 6)]
    assert list(spans([], 6)) == [] and list(spans([0, 0], 6)) == [(0, 2)]
