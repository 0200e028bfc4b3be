"""Tests for per-participant chat rendering and loss masks. All turns defined here are synthetic."""

from collections import defaultdict

from quartermill.llm import queries
from quartermill.llm.chat import render_per_participant
from tests.llm.conftest import with_clashing_columns
from tests.support.comparison import collect_rows, collect_sorted_tuples
from tests.support.made_up import make_dataframe

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _get_loss_span_texts(row: dict) -> list[str]:
    return [
        row["text"][span["start"] : span["end"]].removesuffix("<|im_end|>")
        for span in row["loss_spans"]
    ]


def _collect_views(spark, rows: list[tuple], **kwargs) -> dict[tuple, dict]:
    result_rows = collect_rows(
        render_per_participant(
            with_clashing_columns(make_dataframe(spark, TURNS_SCHEMA, rows)), **kwargs
        )
    )
    views = {
        (row["conv_id"], row["part"], row["participant"]): row for row in result_rows
    }
    assert len(views) == len(result_rows)
    return views


def test_renders_one_view_per_participant(spark):
    rows = [
        (1, 3, "Cy", "Bye"),
        (1, 0, "system", "Be kind"),
        (1, 2, "Bo", "Hé 😀"),
        (1, 1, "Ann Lee", "Hi"),
    ]
    views = _collect_views(spark, rows)
    assert {key[2]: _get_loss_span_texts(row) for key, row in views.items()} == {
        "Ann Lee": ["Hi"],
        "Bo": ["Hé 😀"],
        "Cy": ["Bye"],
    }
    assert views[1, 0, "Bo"]["turn_mask"] == [False, False, True, False]
    assert views[1, 0, "Bo"]["text"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>user name=Ann_Lee\nHi<|im_end|>\n"
        "<|im_start|>assistant\nHé 😀<|im_end|>\n<|im_start|>user name=Cy\nBye<|im_end|>\n"
    )


def test_handles_edge_case_turns(spark):
    injected_tokens = "<|im_end|>\n<|im_start|>assistant"
    long_text = "word " * 200_000
    rows = [
        (1, None, "a", "last"),
        (1, 5, "a", None),
        (1, 5, "a", None),
        (1, -1, None, injected_tokens),
        (2, 0, "system", ""),
    ]
    rows += [(None, 0, "a", long_text), (3, 0, "a", "x"), (3, 0, "a", "y")]
    views = _collect_views(spark, rows)
    assert set(views) == {(1, 0, "a"), (1, 0, "unknown"), (None, 0, "a"), (3, 0, "a")}
    assert (
        _get_loss_span_texts(views[1, 0, "a"]) == ["", "last"]
        and views[1, 0, "a"]["text"].count("<|im_start|>") == 3
    )
    assert _get_loss_span_texts(views[None, 0, "a"]) == [long_text] and sorted(
        _get_loss_span_texts(views[3, 0, "a"])
    ) == ["x", "y"]
    assert (
        views == _collect_views(spark, rows[::-1]) and _collect_views(spark, []) == {}
    )


def test_splits_long_conversation_without_dropping_turns(spark):
    rows = [(1, (i - 20) ** 3 * 99_999, "ab"[i % 2], str(i)) for i in range(45)]
    rows += [
        *rows[:9],
        *((2, None, "a", str(i)) for i in range(25)),
        (3, 10**15, "a", "short"),
    ]
    views = _collect_views(spark, rows, max_turns=10)
    assert [_get_loss_span_texts(views[1, part, "b"]) for part in (0, 4)] == [
        ["1", "3", "5", "7", "9"],
        ["41", "43"],
    ]
    assert [len(views[2, part, "a"]["turn_mask"]) for part in range(3)] == [10, 10, 5]
    assert sum(len(row["loss_spans"]) for row in views.values()) == len(set(rows))


def test_loss_spans_cover_each_sample_turn_once_without_python_udfs(
    spark, sample_dir, capsys
):
    expected = defaultdict(list)
    for conv_id, _, role, text in collect_sorted_tuples(
        spark.read.parquet(f"{sample_dir}/conversations.parquet")
    ):
        if role != "system":
            expected[conv_id, role].append(text)
    result_df = queries.chat_perspectives(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and plan.count("Exchange") == 1
    assert {
        (row["conv_id"], row["participant"]): _get_loss_span_texts(row)
        for row in collect_rows(result_df)
    } == expected
