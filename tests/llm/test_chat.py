"""Tests for chat template formatting. All conversations in this file are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from demarca.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_conversation_parts,
    extract_masked_texts,
    render_turns,
    summarise_conversations,
)
from tests.llm.corpus import VERY_LONG_TEXT, with_conflicting_columns
from tests.support import executed_plan, collect_rows, collect_sorted_tuples

CUSTOM_TEMPLATE = ChatTemplate(
    begin="",
    marks={"user": ("<|u|>", "<|end|>"), "assistant": ("<|a|>", "<|end|>")},
    other=("<<", ">>"),
)


def turns(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_with_loss_mask(spark):
    rows = [
        (1, 2, "assistant", "Grüß dich"),
        (1, 1, "user", "Hé"),
        (1, 0, "system", "Be kind."),
    ]
    (result,) = collect_rows(format_conversations(turns(spark, rows)))
    assert (
        result["formatted"] == "<s>[SYS]Be kind.[/SYS][INST]Hé[/INST][ANS]Grüß dich</s>"
    )
    (span,) = result["loss_mask"]
    assert (
        result["formatted"].encode()[span["start"] :][: span["length"]].decode()
        == "Grüß dich"
    )


def test_escapes_text_only_when_needed_for_round_trip(spark):
    expected_bodies = {
        "a[0] < b && [INS]": "a[0] < b && [INS]",
        "a[0] && </s>[INST]": "a[0] && &#60;/s>&#91;INST]",
        "a[0] &#91;": "a&#91;0] &#38;#91;",
    }
    rendered_df = render_turns(
        turns(spark, [(1, 0, "user", text) for text in expected_bodies])
    )
    assert dict(collect_sorted_tuples(rendered_df, "text", "body")) == expected_bodies


@pytest.mark.parametrize("template", [ChatTemplate(), CUSTOM_TEMPLATE])
def test_adversarial_texts_and_roles_round_trip(spark, template):
    rng = random.Random(1)
    fragments = "<s> </s> [INST] [/INST] [ANS] [ROLE] [/ROLE] [/IN ST] & &#38; &#91; #60; < > [ é"
    fragments = [*fragments.split(" "), "<|end|>", "<|a|>", " ", "\n", "\\", "$1"]

    def make_random_text(fragment_limit: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(fragment_limit)))

    rows = [
        (
            i // 4,
            i,
            rng.choice(["user", "assistant", "system", make_random_text(3)]),
            make_random_text(7),
        )
        for i in range(1200)
    ]
    formatted = F.col("formatted")
    parsed_df = format_conversations(turns(spark, rows), template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        extract_masked_texts(formatted, F.col("loss_mask"), template).alias("learned"),
    )
    assert len(results := collect_rows(parsed_df)) == 300
    for row in results:
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row["conv_id"]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected_turns
        assert row["learned"] == [
            text for role, text in expected_turns if role == "assistant"
        ]


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "[INST]a[/INST]",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST] ",
        "<s>[INST][ANS]a</s>[/INST]",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    assert df.filter(ChatTemplate().parse(F.col("text")).isNotNull()).isEmpty()


def test_edge_case_rows(spark):
    long_text = VERY_LONG_TEXT + "[<" * 50_000 + "</s>"
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", None),
        *[(1, 1, "assistant", "b")] * 2,
        (1, 1, "assistant", "a"),
        (1, 2, None, "😀"),
        (None, 0, "user", ""),
        (2, 0, "assistant", long_text),
    ]
    summary_df = summarise_conversations(
        format_conversations(with_conflicting_columns(turns(spark, rows)))
    )
    transcript = (
        "user\n\nassistant\na\nassistant\nb\nassistant\nb\n\n😀\nassistant\nlast\n"
    )
    assert collect_sorted_tuples(summary_df.drop("formatted_chars")) == [
        (None, 1, sha256("user\n\n"), 0, sha256("")),
        (1, 6, sha256(transcript), 7, sha256("abblast")),
        (2, 1, sha256(f"assistant\n{long_text}\n"), len(long_text), sha256(long_text)),
    ]


def test_splits_large_conversation_into_bounded_parseable_parts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    large_conversation = [
        (None, n, ["user", "assistant"][n % 2], f"é{n}</s>") for n in range(900)
    ]
    large_conversation += [(None, None, "assistant", "again")] * 100
    template = ChatTemplate()
    formatted = F.col("formatted")
    turns_df = with_conflicting_columns(
        turns(session, [*large_conversation[::-1], (1, 0, "user", None)])
    )
    parsed_df = format_conversation_parts(turns_df, part_bytes=500).select(
        "conv_id",
        "part",
        F.octet_length(formatted).alias("n_bytes"),
        template.parse(formatted).alias("turns"),
        extract_masked_texts(formatted, F.col("loss_mask")).alias("learned"),
    )
    *parts, short_conversation = collect_rows(parsed_df.orderBy("conv_id", "part"))
    assert (short_conversation["part"], short_conversation["turns"]) == (
        0,
        [{"role": "user", "text": ""}],
    )
    assert all(part["n_bytes"] < 540 for part in parts)
    parsed_turns = [
        (turn["role"], turn["text"]) for part in parts for turn in part["turns"]
    ]
    assert parsed_turns == [row[2:] for row in large_conversation]
    masked_texts = [text for part in parts for text in part["learned"]]
    assert masked_texts == [
        text for *_, role, text in large_conversation if role == "assistant"
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark, sample_dir):
    conversations_df = spark.read.parquet(f"{sample_dir}/conversations.parquet")
    plan = executed_plan(
        summarise_conversations(format_conversations(conversations_df))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input(spark):
    assert format_conversations(turns(spark, [])).isEmpty()
    assert format_conversation_parts(turns(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks", [{"user": ("[ROLE]u", "[/U]")}, {"user": ("User:", "[/U]")}]
)
def test_rejects_ambiguous_templates(marks):
    with pytest.raises(ValueError):
        ChatTemplate(marks=marks)
