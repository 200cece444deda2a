"""Test that the pruned Jaccard join finds the same links and clusters as a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    tokenize_words,
    random_text,
    random_words,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm import minhash
from tillbook.llm.jaccard_join import drop_near_duplicates, jaccard_join


def brute_force(rows):
    words_by_id = {doc_id: tuple(tokenize_words(text)) for doc_id, text in rows}
    shingle_sets = {
        doc_id: set(zip(*[words[shift:] for shift in range(5)])) or {words}
        for doc_id, words in words_by_id.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    n_links = dict.fromkeys(shingle_sets, 0)
    for a, b in combinations(shingle_sets, 2):
        if 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            n_links[a] += 1
            n_links[b] += 1
            if clusters[a] is not clusters[b]:
                clusters.update(
                    dict.fromkeys(merged := clusters[a] | clusters[b], merged)
                )
    min_id_by_words = {
        words: doc_id for doc_id, words in sorted(words_by_id.items(), reverse=True)
    }
    return sorted(
        (
            doc_id,
            min(clusters[doc_id]),
            n_links[doc_id],
            min_id_by_words[words_by_id[doc_id]],
        )
        for doc_id in shingle_sets
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return words


@pytest.mark.parametrize("block_bytes", [2 << 20, 20_000])
def test_matches_brute_force_on_large_cluster_edit_chain_and_shared_passage(
    spark, block_bytes
):
    rng = random.Random(10)
    base_words = random_words(rng, 120)
    shared_passage = random_words(rng, 40)
    edit_chain = [random_words(rng, 100)]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    tokenized_docs = edit_chain + [
        apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(200)
    ]
    tokenized_docs += [
        shared_passage + random_words(rng, rng.randint(0, 40)) for _ in range(80)
    ]
    tokenized_docs += [random_words(rng, rng.randint(0, 9)) for _ in range(80)]
    rows = list(
        zip(
            rng.sample(range(-100, 10_000), len(tokenized_docs)),
            map(" ".join, tokenized_docs),
        )
    )
    assert collect_sorted_rows(
        jaccard_join(documents(spark, rows), block_bytes=block_bytes)
    ) == brute_force(rows)


def test_handles_edge_case_rows_threshold_boundary_and_long_texts(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(15)]
    long_text = random_text(rng, 200_000)
    boundary_rows = [
        (4, " ".join(words[:12])),
        (5, " ".join(words[:14])),
        (6, " ".join(words[4:])),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        *boundary_rows,
        (7, "Hi, there"),
        (8, "hi there"),
        (9, long_text),
        (10, f"{long_text} more"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*rows, boundary_rows[0], boundary_rows[1], (None, "hi there")]
        )
    )
    assert collect_sorted_rows(jaccard_join(docs)) == brute_force(rows)

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for doc_id, in collect_sorted_rows(deduped_df, "doc_id")] == [
        None,
        1,
        4,
        4,
        6,
        7,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()


def test_min_match_counts_are_smallest_to_reach_posterior_tolerance():
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(n_matches, n_compared):
        density = similarity**n_matches * (1 - similarity) ** (n_compared - n_matches)
        return density[similarity >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(minhash.min_match_counts(160, 0.8, 1e-6), 1):
        assert (
            compute_posterior(min_matches - 1, step * minhash.PRUNE_STEP)
            < 1e-6
            <= compute_posterior(min_matches, step * minhash.PRUNE_STEP)
        )


@pytest.mark.parametrize("n_shared, survivors", [(80, 300), (30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, survivors
):
    word_lists = [[f"p{pair}w{i}" for i in range(100)] for pair in range(300)]
    texts = pa.array(
        [
            " ".join(variant)
            for words in word_lists
            for variant in (words, words[:n_shared])
        ]
    )
    signatures = minhash.compute_signatures(*minhash.shingles(texts, 1), 160)
    pairs = np.arange(600).reshape(-1, 2)
    match_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    similarity = n_shared / 100
    assert (match_counts.mean(), match_counts.var()) == pytest.approx(
        (160 * similarity, 160 * similarity * (1 - similarity)), rel=0.2
    )
    assert (
        len(
            minhash.prune_candidates(
                signatures, pairs, minhash.min_match_counts(160, 0.8, 1e-6)
            )
        )
        == survivors
    )
