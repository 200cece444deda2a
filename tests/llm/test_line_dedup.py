"""Test that winnowing-based deduplication removes the same lines as a brute-force comparison of all runs."""

import random

import pytest

from tests.llm.corpus import (
    documents,
    sort_rows,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm.line_dedup import dedup_lines, drop_repeated_lines


def brute_force(rows, min_lines, min_chars):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_lines = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        removed = set()
        for start in range(len(nonblank_lines)):
            for end in range(start + 1, len(nonblank_lines) + 1):
                run = tuple(line for _, line in nonblank_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(line_no for line_no, _ in nonblank_lines[start:end])
                seen.add(run)
        for (prev_line_no, _), (next_line_no, _) in zip(
            nonblank_lines, nonblank_lines[1:]
        ):
            removed.update(
                range(prev_line_no, next_line_no)
                if {prev_line_no, next_line_no} <= removed
                else []
            )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result.append((doc_id, deduped_text, len(lines), sorted(removed)))
    return result


@pytest.mark.parametrize("min_lines, min_chars", [(3, 200), (4, 25), (1, 200)])
def test_matches_brute_force_on_lines_repeated_in_many_contexts(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    boilerplate = [
        "",
        " ",
        "home",
        " home\r",
        "menu",
        "login",
        "é",
        random_text(rng, 3),
        random_text(rng, 4),
        random_text(rng, 60),
    ]

    def generate_text():
        return "\n".join(
            rng.choice(boilerplate) if rng.random() < 0.8 else random_text(rng, 2)
            for _ in range(rng.randint(0, 14))
        )

    rows = [(doc_id, generate_text()) for doc_id in rng.sample(range(-50, 1000), 120)]
    expected = brute_force(rows, min_lines, min_chars)
    assert 20 < sum(bool(removed) for *_, removed in expected) < len(rows)
    assert (
        collect_sorted_rows(dedup_lines(documents(spark, rows), min_lines, min_chars))
        == expected
    )


def test_handles_edge_case_rows_and_long_text(spark):
    run = "a\nb\nc"
    long_text = "\n".join(f"line {line_no}" for line_no in range(60_000))
    rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, f"x\n{run}"),
        (3, f"x\n{run}"),
        (4, f"{long_text}\n{long_text}\nend"),
        (5, "z\n" * 9),
    ]
    assert collect_sorted_rows(
        dedup_lines(with_conflicting_columns(documents(spark, rows))), "doc_id", "text"
    ) == sort_rows(
        [
            (None, run),
            (1, None),
            (2, ""),
            (3, "x"),
            (3, "x"),
            (4, f"{long_text}\nend"),
            (5, "z\n"),
        ]
    )


def test_filter_preserves_schema_and_drops_only_documents_emptied_by_dedup(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "a\n\nb\nc\nnew"),
        (4, None),
        (5, " "),
    ]
    expected_rows = [(1, "a\nb\nc"), (3, "new"), (4, None), (5, " ")]
    result_df = drop_repeated_lines(with_conflicting_columns(documents(spark, rows)))
    expected_df = with_conflicting_columns(documents(spark, expected_rows))
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
