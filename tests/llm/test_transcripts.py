"""Transcript parsing on chats made up for the test."""

from __future__ import annotations

from tidemark.llm.transcripts import fit_speakers, format_chats, marker

KIND = "id long, turns array<struct<role:string,text:string>>"


def chat(i: int) -> list[tuple[str, str]]:
    names = (("User: ", "Assistant: "), ("[human] ", "[bot] "))[i % 2]
    return [(("user", "assistant")[k % 2], f"{names[k % 2]}{'Why is it so?' if k % 2 == 0 else 'Because of this.'}\nmore words {k}") for k in range(4)]


def test_markers():
    assert marker("### Response: x") == ("response", 14)
    assert marker("<|im_start|>user")[0] == "user"
    assert marker("at 10:30 we met") == ("", 0)


def test_roles_and_rendering(spark):
    model = fit_speakers(spark.createDataFrame([(i, chat(i)) for i in range(40)], KIND))
    text = "\n".join(t for _, t in chat(0))
    rows = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, None, 0), (3, " \n", 0)], "id long, text string, turns int")
    found = sorted(format_chats(rows, model).collect(), key=lambda r: r.id)
    assert [t.role for t in found[0].turns] == ["user", "assistant"] * 2
    assert found[0].turns[0].text == "Why is it so?\nmore words 0"
    assert found[0].chat.startswith("<|user|>\nWhy is it so?\nmore words 0\n<|end|>\n<|assistant|>\n")
    assert found[0] == found[1] and found[2].chat == found[3].chat == ""
    assert format_chats(rows.where("false"), model).count() == 0
