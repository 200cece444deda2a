"""Tests for text folding, lexicon matching and lexicon learning. Insults and obfuscated spellings are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    random_text,
    random_words,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.folding import fold
from tillbook.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {"dolt": 1.0, "rotten egg": 2.0, "egg": 0.5, "nincompoop*": 1.5, "trash": 1.0},
    ["trash can"],
    0.01,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.mark.parametrize(
    "disguised",
    [
        "SILLY",
        "s1lly",
        "$i11y",
        "s!lly!",
        "ѕіllу",
        "sí\u200blly",
        "ｓｉｌｌｙ",
        "@silly",
        "5illy...",
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised):
    assert fold(disguised) == fold("silly")


def test_fold_drops_numbers_and_is_idempotent():
    assert fold("Room 455, 7.50") == "room"
    folded_chars = fold(" ".join(map(chr, range(0xD800))))
    assert fold(folded_chars) == folded_chars


def test_scores_are_length_normalized_and_respect_exceptions(spark):
    weights = {
        "you D0LT": 1.0,
        "dolt dolt": 2.0,
        "a dolthead in Cheggford": 0.0,
        "rotten,\n egg": 2.0,
        "egg rotten": 0.5,
        "nincompoopery": 1.5,
        "the trash can": 0.0,
        "trash cannot, trash can": 1.0,
        "word " * 300_000 + "dolt": 1.0,
    }
    actual = collect_sorted_rows(
        score_toxicity(documents(spark, enumerate(weights)), LEXICON), "doc_id", "score"
    )
    densities = [
        weight / (len(fold(text).split()) + 50) for text, weight in weights.items()
    ]
    assert [score for _, score in actual] == pytest.approx(
        [density / (density + 0.01) for density in densities]
    )


def test_drop_toxic_handles_edge_case_rows_and_score_at_threshold(spark):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (3, "fine"),
        (3, "fine"),
        (6, "dolt" + " word" * 50),
    ]
    df = with_conflicting_columns(
        documents(
            spark,
            [*clean_rows, (None, "dolt"), (4, "dolt"), (5, "dolt" + " word" * 49)],
        )
    )
    assert score_toxicity(df, LEXICON).count() == 9
    assert collect_sorted_rows(drop_toxic(df, LEXICON)) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )
    assert drop_toxic(documents(spark, []), LEXICON).isEmpty()


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, None), (None, 1)]])
def test_scores_are_zero_without_toxic_training_examples(spark, marks):
    df = documents(spark, [(1, "some words"), (2, None)])
    lexicon = learn_lexicon(with_conflicting_columns(df), labels(spark, marks))
    assert collect_sorted_rows(score_toxicity(df, lexicon), "score") == [(0.0,), (0.0,)]


def test_learn_lexicon_finds_stems_and_is_robust_to_near_duplicates(spark):
    rng = random.Random(3)
    make_insult = lambda: "xorq" + rng.choice("abcdefgh") + rng.choice("aeiou")
    examples = [(random_text(rng, 80), 0) for _ in range(400)]
    examples += [
        (f"{make_insult()} {random_text(rng, 80)} {make_insult()}", 1)
        for _ in range(40)
    ]
    template = [
        make_insult(),
        *[f"bystander{letter}x"[::-1] for letter in "abcdefghjkmn"],
        make_insult(),
        *random_words(rng, 30),
    ]
    for _ in range(600):
        variant = [
            random_text(rng, 1) if rng.random() < 0.05 and "xorq" not in word else word
            for word in template
        ]
        examples.append((" ".join(variant), 1))
    examples += [(f"{random_text(rng, 40)} {word}", 0) for word in template[1:13]]

    train_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    lexicon = learn_lexicon(
        train_df,
        labels(spark, [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]),
    )
    test_rows = [
        (1, f"xorqzz {random_text(rng, 80)} x0rqyy"),
        (2, " ".join(template[1:13])),
        (3, random_text(rng, 80)),
    ]
    assert collect_sorted_rows(
        drop_toxic(documents(spark, test_rows), lexicon), "doc_id"
    ) == [(2,), (3,)]


def test_toxicity_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    scored_df = queries.toxicity(spark, sample_dir)
    held_out = scored_df.filter("held_out").join(labels_df, "doc_id").toPandas()
    assert (held_out["predicted"] == held_out["toxic"]).mean() >= 0.95
    assert held_out["predicted"][held_out["toxic"] == 1].mean() >= 0.7

    flipped_label = F.when(
        F.col("doc_id").isin(held_out["doc_id"].tolist()), 1 - F.col("toxic")
    ).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        queries.toxicity(spark, str(tmp_path))
    ) == collect_sorted_rows(scored_df)
