"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import product
from os.path import commonprefix

from layerlake.llm.preferences import ChatTemplate, format_preferences
from layerlake.session import settings
from tests.llm.support import uses_python_udf, table, with_conflicting_columns
from tests.support import values

PLAIN_TEMPLATE = ChatTemplate(opening="[", separator="]", closing=";")


def create_turns_df(spark, rows):
    return with_conflicting_columns(
        table(spark, rows, "conv_id long, turn long, role string, text string")
    )


def render(turns) -> str:
    return "".join(f"[{role}]{text};" for role, text in turns)


def get_loss_mask_texts(row, side: str) -> list[str]:
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_matches_brute_force_including_multi_row_pairs(spark):
    rng = random.Random(0)

    def generate_turns(max_turns: int) -> list[tuple[str, str]]:
        return rng.choices(
            list(product(["user", "assistant"], ["", "ja", "𝄞"])),
            k=rng.randint(0, max_turns),
        )

    prefixes = [
        [("system", "Hi"), *generate_turns(60 if conv_id % 5 == 0 else 3)]
        for conv_id in range(100)
    ]
    pairs = [
        (prefix + generate_turns(12), prefix + generate_turns(12))
        for prefix in prefixes
    ]
    sides = [
        [
            (n, i, *turn)
            for n, pair in enumerate(pairs)
            for i, turn in enumerate(pair[side])
        ]
        for side in (0, 1)
    ]
    result = format_preferences(
        *[create_turns_df(spark, side) for side in sides],
        PLAIN_TEMPLATE,
        turns_per_row=24,
    )
    result = result.orderBy("part").collect()
    assert (
        max(row["part"] for row in result) > 2
        and max(row["shared_turns"] for row in result) <= 24
    )
    for conv_id, pair in enumerate(pairs):
        rows, shared_turns = [
            row for row in result if row["conv_id"] == conv_id
        ], commonprefix(pair)
        assert "".join(row["prompt"] for row in rows) == render(shared_turns)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(shared_turns) :]
            assert "".join(row[side] for row in rows) == render(completion)
            assistant_texts = [
                f"{text};" for role, text in completion if role == "assistant"
            ]
            assert [
                part for row in rows for part in get_loss_mask_texts(row, side)
            ] == assistant_texts


def test_splits_skewed_pair_with_duplicate_or_null_turn_numbers(spark):
    skewed_df = create_turns_df(
        spark, [(7, turn, "user", str(n)) for turn in (3, None) for n in range(2000)]
    )
    turn_counts = values(
        format_preferences(skewed_df, skewed_df, turns_per_row=200), "shared_turns"
    )
    assert sum(turn_counts) == 4000 and max(turn_counts) < 200


def test_split_pair_matches_unsplit_pair_regardless_of_turn_numbering(spark):
    turns = [("assistant" if n % 2 else "user", f"say {n}") for n in range(900)]
    suffix = [
        (7, 2**62, "assistant", "far"),
        *[(7, None, "assistant", f"late {n}") for n in range(120)],
    ]
    chosen_df = create_turns_df(
        spark, [(7, n, *turn) for n, turn in enumerate(turns)] * 2 + suffix
    )
    rejected_df = create_turns_df(
        spark, [(7, 10 * n - 50, *turn) for n, turn in enumerate(turns[:777])] + suffix
    )
    (unsplit,) = format_preferences(
        chosen_df, rejected_df, PLAIN_TEMPLATE, turns_per_row=10_000
    ).collect()
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = (
            format_preferences(
                chosen_df, rejected_df, PLAIN_TEMPLATE, turns_per_row=100
            )
            .orderBy("part")
            .collect()
        )
    assert sum(row["shared_turns"] for row in rows) == unsplit["shared_turns"] == 777
    assert (
        "".join(row["prompt"] for row in rows)
        == unsplit["prompt"]
        == render(turns[:777])
    )
    for side in ("chosen", "rejected"):
        assert max((row["prompt"] + row[side]).count(";") for row in rows) == 50
        assert "".join(row[side] for row in rows) == unsplit[side]
        assert [
            part for row in rows for part in get_loss_mask_texts(row, side)
        ] == get_loss_mask_texts(unsplit, side)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 1_000_000
    chosen = [
        (None, 5, None, None),
        *[(None, None, "assistant", "a")] * 2,
        (1, 0, "user", "q"),
    ]
    rejected = [
        (None, 70, None, ""),
        (None, 90, "assistant", long_text),
        (1, 0, "user", "q"),
        (2, 0, "assistant", "b"),
    ]
    result_df = format_preferences(
        create_turns_df(spark, chosen), create_turns_df(spark, rejected), PLAIN_TEMPLATE
    )
    assert not uses_python_udf(result_df)
    assert values(
        result_df, "conv_id", "prompt", "chosen", "rejected", "is_trainable"
    ) == [
        (None, "[unknown];", "[assistant]a;", f"[assistant]{long_text};", True),
        (1, "[user]q;", "", "", False),
        (2, "", "", "[assistant]b;", False),
    ]
    assert (
        format_preferences(
            create_turns_df(spark, []), create_turns_df(spark, [])
        ).collect()
        == []
    )
