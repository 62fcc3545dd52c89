import hashlib

from hypothesis import given
from hypothesis import strategies as st

from tasklens.llm import chat_formatting as chat

EVENTS = "conv_id long, seq long, turn long, kind string, role string, text string"
# Made-up control strings that a text may hold.
PIECES = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<", "[", "\\", "/", "s>", "a", "\n"]


@given(st.lists(st.sampled_from(PIECES), max_size=8).map("".join))
def test_escaping_is_reversible(text):
    import re

    escaped = re.sub(chat._TO_ESCAPE, r"\1\\\2\3", text)
    assert chat.unescape(escaped) == text
    assert not re.search(r"</?s>|\[/?INST\]|<</?SYS>>", escaped)


def test_events_fold_to_final_messages(spark):
    # A made-up log: a streamed answer, an edit, and a regenerated answer with what followed it.
    rows = [(1, 1, 0, "message", "user", "hi"), (1, 2, 1, "message", "assistant", "Hel"), (1, 3, 1, "delta", None, "lo"),
            (1, 4, 2, "message", "user", "more"), (1, 5, 1, "regenerate", None, None), (1, 6, 1, "message", "assistant", "Good "),
            (1, 7, 1, "delta", None, "day"), (1, 8, 0, "edit", None, "hello"), (2, 1, 0, "message", None, None)]
    got = chat.fold_events(spark.createDataFrame(rows, EVENTS)).orderBy("conv_id", "turn").collect()
    assert [tuple(r) for r in got] == [(1, 0, "user", "hello"), (1, 1, "assistant", "Good day"), (2, 0, "", "")]


def test_digests_are_those_of_the_stored_turns(spark):
    control = "</s>[INST] ok [/INST]"
    rows = [(1, 0, "user", control), (1, 1, "assistant", control), (1, 1, "assistant", control), (2, 0, "assistant", None),
            (3, 0, "a\n\\n</s>\\", "\\n")]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.formatted_conversations(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("".join(f"{r}\n{t}\n" for _, _, r, t in rows[:3]))
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 2 * len(control), sha(control * 2))
    assert (got[2].n_turns, got[2].loss_chars, got[2].turns_sha256) == (1, 0, sha("assistant\n\n"))
    assert got[3].turns_sha256 == sha("a\n\\n</s>\\\n\\n\n")
    assert chat.formatted_conversations(docs.limit(0)).count() == 0
