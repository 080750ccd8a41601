import random

import pytest

from layerlake.llm.line_dedup import drop_duplicate_lines
from tests.llm.support import create_documents_df, uses_python_udf
from tests.support import values


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1] <= max_edits


def brute_force(rows, max_edits):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, dropped = text.split("\n"), []
        for line_index, line in enumerate(lines):
            if line.strip():
                dropped += [line_index] * any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
                seen.add(line)
        result.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in dropped),
                len(lines),
                dropped,
            )
        )
    return result


def add_typos(rng: random.Random, line: str) -> str:
    """Return `line` with up to three random single-character edits."""
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "b", "é", "𝄞"])
            + line[pos + rng.randrange(2) :]
        )
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base_lines = ["".join(rng.choices("abc é𝄞", k=length)) for length in range(27)]
    rows = [
        (doc_id, "\n".join(add_typos(rng, rng.choice(base_lines)) for _ in range(6)))
        for doc_id in range(70)
    ]
    assert values(
        drop_duplicate_lines(create_documents_df(spark, rows), edits)
    ) == brute_force(rows, edits)


def test_handles_many_near_duplicates_and_very_long_lines(spark):
    similar_lines = "\n".join(
        f"page {chr(0x4E00 + offset)} of the book" for offset in range(5000)
    )
    long_line = "".join(random.Random(0).choices("abcdef ", k=200_000))
    rows = [
        (1, similar_lines),
        (2, long_line),
        (3, long_line[:123_456] + long_line[123_457:]),
        (4, f"x{long_line}x"),
    ]
    assert values(
        drop_duplicate_lines(create_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        (1, "page 一 of the book"),
        (2, long_line),
        (3, ""),
        (4, f"x{long_line}x"),
    ]


def test_handles_edge_cases(spark):
    rows = [
        (None, "first line\nown"),
        (1, None),
        (2, ""),
        (3, "first line\n\n \n\nfirst lime"),
    ]
    rows += [(4, "twice"), (4, "twice")]
    result = drop_duplicate_lines(create_documents_df(spark, rows))
    assert not uses_python_udf(result)
    assert values(result) == [
        (None, "own", 2, [0]),
        (1, None, 0, []),
        (2, "", 1, []),
        (3, "first line\n\n \n", 5, [4]),
        (4, "twice", 1, []),
    ]
    assert drop_duplicate_lines(create_documents_df(spark, [])).collect() == []
