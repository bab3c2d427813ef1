"""Chat transcripts: folding of events and exact round trips. All turns are made up."""

import hashlib
import random

from claimlens.llm import chat

SCHEMA = "conv_id long, seq long, kind string, target long, role string, text string"


def test_round_trip_of_control_strings():
    rnd = random.Random(4)
    parts = [chat.START, chat.END, "<|", "<\\|", "<\\\\|", "<", "|", "\\", "\n", "user", "assistant", "🙂", "", "|>"]
    for _ in range(5000):
        messages = [("".join(rnd.choices(parts, k=rnd.randint(0, 3))) if rnd.random() < 0.5 else "assistant",
                     "".join(rnd.choices(parts, k=rnd.randint(0, 6)))) for _ in range(rnd.randint(0, 5))]
        text, spans = chat.render(messages)
        assert chat.parse(text) == messages
        learned = [chat.unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2])]
        assert learned == [said for role, said in messages if role == "assistant"]


def test_events_fold_into_final_messages():
    events = [("message", None, "user", "Hi"), ("delta", None, "assistant", "He"), ("delta", None, "assistant", "llo"),
              ("regenerate", None, "assistant", ""), ("delta", None, "assistant", "Hey"), ("message", None, "user", "More"),
              ("edit", 2, "user", "Less"), ("message", None, "assistant", "So"), ("unknown", None, "x", "y")]
    assert chat.fold(events) == [("user", "Hi"), ("assistant", "Hey"), ("user", "Less"), ("assistant", "So")]
    assert chat.fold([*events, ("edit", 0, "", "Ho")]) == [("user", "Ho")]
    assert chat.fold([("regenerate", None, "a", ""), ("edit", 5, "a", "b")]) == [("a", "b")]


def test_logs_on_spark(spark):
    rows = [(1, 2, "message", None, "assistant", "B"), (1, 1, None, None, "user", "A"), (1, 3, "delta", None, "assistant", "C"),
            (2, 1, "message", None, None, None), (2, 1, "message", None, None, None), (None, 1, "message", None, "user", "x")]
    logs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS log", "2 AS formatted")
    transcripts = chat.format_chats(logs)
    got = {r.conv_id: chat.parse(r.formatted) for r in transcripts.collect()}
    assert got == {1: [("user", "A"), ("assistant", "BC")], 2: [("", ""), ("", "")], None: [("user", "x")]}
    one = chat.transcript_digests(transcripts).where("conv_id = 1").first()
    assert (one.n_turns, one.loss_chars) == (2, 2)
    assert one.turns_sha256 == hashlib.sha256(b"user\nA\nassistant\nBC\n").hexdigest()
    assert one.loss_sha256 == hashlib.sha256(b"BC").hexdigest()
    assert chat.format_chats(logs.limit(0)).count() == 0
