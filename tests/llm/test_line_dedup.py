from corpus_samples import odd_docs, text

from tasklens.llm.line_dedup import dedup_lines, repeated_runs


def test_later_copies_of_long_runs_go(spark, text):
    passage = [text(20, k) for k in range(4)]
    rows = [(1, "\n".join(["first", *passage, "end"])), (2, "\n".join(["second", *passage[:2], "", *passage[2:], "other end"])),
            (3, "\n".join(["third", passage[0], "not long enough"])), (4, "\n".join(passage))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in dedup_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("second\nother end", 5), 3: (rows[2][1], 0), 4: ("", 4)}
    runs = {(r.doc_id, r.source_id, r.from_line, r.to_line) for r in repeated_runs(docs).collect()}
    assert runs == {(2, 1, 1, 5), (4, 1, 0, 3)}


def test_odd_rows_keep_their_place_and_columns(odd_docs):
    out = dedup_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "n_removed"]
    got = {(r.doc_id, r.text if r.doc_id < 4 else bool(r.text)) for r in out.collect()}
    assert got == {(1, None), (2, ""), (3, " \n\t "), (4, True), (5, False), (6, True), (7, True)}
    assert dedup_lines(odd_docs.limit(0)).count() == 0
