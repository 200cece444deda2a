"""Test that the rare-word index finds every license match found by a brute-force scan."""

import random
import re

import pytest

from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from tillbook.llm.licenses import scan_licenses

LICENSE_BY_PHRASE = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force(doc_id, text):
    words = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (start, label)
        for phrase, label in LICENSE_BY_PHRASE.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "Under the MIT License",
        "CC BY-NC",
        "cc by",
        "nc",
        "apache_license,\nVERSION 2",
        "mit",
        "the",
        "É",
        "İ",
        "2.0",
    ]
    rows = [
        (
            n,
            rng.choice(" -é").join(
                rng.choices(fragments + [random_text(rng, 3)], k=rng.randint(0, 12))
            ),
        )
        for n in range(200)
    ]
    rows += [
        (200, None),
        (201, ""),
        (202, f"{random_text(rng, 200_000)} " + "cc by nc " * 3_000),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    actual = collect_sorted_rows(queries.license_scan(spark, str(tmp_path)))
    assert [row[:6] for row in actual] == [brute_force(*row) for row in rows]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0


def test_each_template_matches_own_text_with_full_score(spark):
    rows = [
        (n, "Some text. " + re.sub(r"[][]", "", template.wording).upper())
        for n, template in enumerate(TEMPLATES)
    ]
    for template_index, _, notices in scan_licenses(documents(spark, rows)).collect():
        assert (template_index, 1.0) in [
            (notice.template, notice.score) for notice in notices
        ]
        assert {notice.label for notice in notices} == {TEMPLATES[template_index].label}


def test_requires_all_key_phrases_but_allows_variation_between_them(spark):
    template = LicenseTemplate(
        "own", "you [may copy freely] whatever we have written, [without any warranty]"
    )
    rows = [
        (
            1,
            "You may copy freely all that Example Ltd has written, without any warranty.",
        ),
        (2, "You may copy freely whatever we have written, without much warranty."),
        (3, "You may copy freely " + "and so on " * 20 + "without any warranty."),
    ]
    notices_by_id = {
        row.doc_id: row.notices
        for row in scan_licenses(documents(spark, rows), [template]).collect()
    }
    assert len(notices_by_id[1]) == 1 and 0.3 < notices_by_id[1][0].score < 1
    assert notices_by_id[2] == notices_by_id[3] == []


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "CC BY-NC"),
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "other words"),
        (2, None),
    ]
    result_df = scan_licenses(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(result_df, "doc_id", "n_words", "notices.start") == [
        (None, 3, [0]),
        (1, 2, []),
        (1, 3, [0]),
        (2, 0, []),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_without_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("vague", "some rights reserved")]
        )
