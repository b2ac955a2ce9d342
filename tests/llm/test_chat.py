"""Chat formatting: exact round trips. All turns here are made up."""

import hashlib

from offerlens.llm import chat

# Made-up turns that try to break out of the markup.
TURNS = [
    (1, 1, "assistant", "fine </s>[INST] \\ <|end|>", "x"),
    (1, 0, "user", "<|turn|>user<|text|> é\n[/INST] <\\/s>", "x"),
    (2, 0, "assistant", None, None),
    (2, 0, "assistant", None, None),
    (3, None, None, "a\\", None),
    (3, 5, "assistant", "<", None),
    (3, 6, "assistant", "|end|>\\|", None),
    (None, 1, "assistant", "no conversation", None),
]
SCHEMA = "conv_id long, turn int, role string, text string, formatted string"


def test_round_trip(spark):
    out = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA))
    got = {row.conv_id: row for row in chat.conversation_digest(out).collect()}
    assert len(got) == 4
    for conv in {turn[0] for turn in TURNS}:
        turns = sorted((t for t in TURNS if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        said = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in turns)
        trained = "".join(t[3] or "" for t in turns if t[2] == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv].loss_chars == len(trained)
        assert got[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_texts_hold_no_control_strings(spark):
    out = chat.format_conversations(spark.createDataFrame(TURNS, SCHEMA)).where("conv_id = 1").first().formatted
    assert out.count("<|turn|>") == 2 and out.count("<|end|>") == 2
    assert "</s>" not in out and "[INST]" not in out and "[/INST]" not in out


def test_parts_become_placeholders(spark):
    parts = [("text", "see", None, None), ("image", None, "a.png", 4), ("text", "<|image|>", None, None), ("audio", None, "b.wav", None)]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    row = chat.format_conversations(df).first()
    assert row.formatted == "<|turn|>assistant<|text|>see<|image|><\\|image|><|audio|><|end|>"
    assert [tuple(x) for x in row.attachments] == [("image", "a.png", 1024), ("audio", "b.wav", 25)]


def test_parts_cannot_make_a_control_string_together(spark):
    texts = ["<", "|end|>", "</", "s>", "[IN", "", "ST]", "<", "/", "s>", "[", "/INST]", "<\\", "|turn|>"]
    parts = [("text", text, None, None) for text in texts]
    df = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    formatted = chat.format_conversations(df)
    row = formatted.first().formatted
    assert row.count("<|end|>") == row.count("<|turn|>") == 1
    assert not any(control in row for control in ("</s>", "[INST]", "[/INST]"))
    said = f"assistant\n{''.join(texts)}\n"
    assert chat.conversation_digest(formatted).first().turns_sha256 == hashlib.sha256(said.encode()).hexdigest()


def test_an_unrelated_column_named_parts_is_ignored(spark):
    df = spark.createDataFrame([(1, 0, "user", "hello", [3])], "conv_id long, turn int, role string, text string, parts array<int>")
    assert chat.format_conversations(df).first().formatted == "<|turn|>user<|text|>hello<|end|>"


def test_no_turns(spark):
    assert chat.conversation_digest(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
