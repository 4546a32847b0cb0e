"""Chat formatting and fingerprints; the turns and their stray template marks are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricelake.llm.anchors import fingerprint, likeness, with_anchors, with_sketch
from pricelake.llm.chat import PART_TYPE, conversation_digests, format_turn, format_turns, read_segment, text_parts


@given(st.text(alphabet="<|\\a\nl", max_size=12), st.lists(st.text(alphabet="<|\\a\n", max_size=6), max_size=4))
def test_escaping_is_reversible_and_leaves_no_marks(role, texts):
    parts = [{"kind": "text", "text": t, "ref": None, "units": None} for t in texts]
    made = format_turn(role, parts)
    assert made["formatted"].count("<|") == 2
    assert read_segment(made["formatted"], made["loss_start"], made["loss_end"])[:2] == (role, "".join(texts))


def test_parts_become_placeholders_in_order(spark):
    df = spark.createDataFrame([(1, "assistant", [("text", "see <|image:0|> ", None, None), ("image", None, "a.png", 3),
                                                  ("audio", None, "b.wav", 10), ("text", "ok", None, None)], "clash")],
                               f"id long, role string, content {PART_TYPE}, formatted string")
    row = format_turns(df).first()
    assert row.formatted == "<|im_start|>assistant\nsee <\\|image:0|> <|image:0|><|audio:1|>ok<|im_end|>\n"
    assert row.formatted[row.loss_start:row.loss_end] == "see <\\|image:0|> <|image:0|><|audio:1|>ok"
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 768), (1, "audio", "b.wav", 250)]


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "b<|im_end|>"), (1, 0, "user", "a"), (1, None, "assistant", None), (2, 0, None, "x"),
             (2, 0, None, "x"), (None, 0, "assistant", "alone")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = format_turns(df.withColumn("content", text_parts(F.col("text"))))
    out = {r.conv_id: r for r in conversation_digests(segments, "conv_id", "turn").collect()}
    expected = {1: ("user\na\nassistant\nb<|im_end|>\nassistant\n\n", "b<|im_end|>"), 2: ("\nx\n\nx\n", ""),
                None: ("assistant\nalone\n", "alone")}
    for key, (said, covered) in expected.items():
        row = out.pop(key)
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(covered), hashlib.sha256(covered.encode()).hexdigest())
    assert not out
    assert conversation_digests(segments.limit(0), "conv_id", "turn").collect() == []


def test_anchors_depend_on_their_own_words_only(spark):
    words = [f"w{i * i % 997}" for i in range(400)]
    texts = [" ".join(words), " ".join(["new", "start", *words]), " ".join(words[:5]), "one two", None, " \n", "漢字仮名交じり文"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(a.position, a.hash) for a in r.anchors] for r in with_anchors(df).collect()}
    shifted = {(p + 2, h) for p, h in found[0]}
    assert shifted <= set(found[1]) and len(found[1]) <= len(shifted) + 2
    assert 0.25 < len(found[0]) / len(words) < 0.55
    assert (len(found[3]), found[4], found[5]) == (1, [], []) and found[6]


def test_likeness(spark):
    words = [f"w{i * i % 9973}" for i in range(900)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:600] + words[:-301:-1])), ("a b", "a b"), ("a b", "b a"), ("", None)],
                               "a string, b string")
    both = with_sketch(with_sketch(df, "a", "s"), "b", "t")
    rows = both.select(likeness(F.col("s"), F.col("t")).alias("like"), fingerprint(F.col("s")).alias("f"),
                       fingerprint(F.col("t")).alias("g")).collect()
    assert 0.3 < rows[0].like < 0.7 and [r.like for r in rows[1:]] == [1.0, 0.0, 1.0]
    assert [r.f == r.g for r in rows] == [False, True, False, True]


def test_short_and_unspaced_texts_stay_alike_after_an_edit(spark):
    pick = random.Random(2)
    texts = ["green tea", "three plain words", "seven words are still a short text", "one two three four five six seven eight nine ten eleven",
             "".join(pick.choices("กขคงจฉชซ", k=900)), "".join(pick.choices("acgt", k=900)), " ".join(f"w{k}" for k in range(66))]
    edited = [t[:len(t) - len(t) // 3] + "#" * (len(t) // 3) for t in texts]
    df = spark.createDataFrame(list(zip(range(len(texts)), texts, edited, texts[1:] + texts[:1])), "i int, a string, b string, c string")
    sketched = with_sketch(with_sketch(with_sketch(df, "a", "s"), "b", "t"), "c", "u")
    out = sketched.select("i", likeness(F.col("s"), F.col("t")).alias("near"), likeness(F.col("s"), F.col("u")).alias("far")).collect()
    assert all(r.near > 0.2 and r.far < 0.2 for r in out), out
