"""Test that each pipeline stage removes exactly the content it targets. The toxic examples are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from tillbook.llm.staging import stage


def write_tables(spark, output_dir, doc_rows, label_rows, item_rows):
    docs = with_conflicting_columns(documents(spark, doc_rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, label_rows, doc_id=pa.int64(), toxic=pa.int32()).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    table(spark, item_rows, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_chained_stages_remove_only_targeted_content(spark, tmp_path):
    rng = random.Random(12)
    shared_passage = random_text(rng, 55)
    item = random_text(rng, 30)
    original_text = random_text(rng, 200)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(200)} | {
        200: None,
        201: random_text(rng, 100_000),
        None: "no id",
    }
    toxic_texts = {
        doc_id: f"{random_text(rng, 20)} blaggard {random_text(rng, 20)} varlet"
        for doc_id in range(300, 330)
    }
    texts |= toxic_texts | {
        400: f"first\n{shared_passage}",
        401: f"second\n{shared_passage}",
        402: shared_passage,
    }
    texts |= {
        500: original_text,
        501: f"{original_text} again",
        502: "",
        600: f"{random_text(rng, 40)} {item} {random_text(rng, 40)}",
    }
    labels = [
        (doc_id, int(doc_id in toxic_texts))
        for doc_id in [*range(150), *range(300, 320)]
    ]
    docs = write_tables(
        spark, tmp_path, [*texts.items(), (0, texts[0])], labels, [(1, item)]
    )

    expected_dtypes = docs.dtypes
    changes_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, str(tmp_path)))
        assert docs.dtypes == expected_dtypes
        output_texts = dict(collect_sorted_rows(docs, "doc_id", "text"))
        changes_by_stage[stage_name] = {
            doc_id: output_texts.get(doc_id)
            for doc_id, text in texts.items()
            if output_texts.get(doc_id, "gone") != text
        }
        texts = output_texts
    assert changes_by_stage == {
        "toxicity": dict.fromkeys(toxic_texts),
        "line_dedup": {401: "second", 402: None},
        "jaccard_join": {501: None, 502: None},
        "decontamination": {600: None},
    }
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    } == set(texts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
