"""Test that decontamination finds every leaked benchmark item and reports its exact similarity."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    tokenize_words,
    random_text,
    random_words,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.decontamination import drop_contaminated, find_leaks
from tillbook.llm.simhash import HammingIndex, window_fingerprints


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def shingles(words):
    return set(zip(*[words[shift:] for shift in range(5)]))


def random_hashes(rng, count):
    return rng.integers(0, 2**64, count, dtype=np.uint64)


@pytest.mark.parametrize("sizes", [[1, 14, 255], [7, 300], [7, 3_000]])
def test_fingerprints_match_bitwise_majority(sizes):
    hashes = random_hashes(np.random.default_rng(1), 2_500)
    hashes[100:420] = 2**64 - 1
    bits = hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1
    for size, actual in window_fingerprints(hashes, sizes).items():
        majority_masks = [
            2 * bits[start : start + size].sum(axis=0) > size
            for start in range(len(hashes) - size + 1)
        ]
        assert actual.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask))
            for mask in majority_masks
        ]


@pytest.mark.parametrize("radius", [0, 1, 4, 8])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    fingerprints = np.repeat(random_hashes(rng, 100), 2)
    flip_masks = [
        sum(
            1 << int(bit)
            for bit in rng.choice(64, rng.integers(0, radius + 3), replace=False)
        )
        for _ in range(5_000)
    ]
    probes = rng.choice(fingerprints, len(flip_masks)) ^ np.array(flip_masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


def test_finds_exact_and_edited_copies_with_high_recall(spark):
    rng = random.Random(7)
    shared_prefix = "which of the following statements is true"
    items = [
        f"{shared_prefix * (n % 2)} {random_text(rng, rng.randint(8, 70))}".split()
        for n in range(30)
    ]
    items.append(random_words(rng, 400))
    rows, source_item_ids = [], []
    for i in range(300):
        source_item_ids.append(rng.randrange(len(items)))
        words = list(items[source_item_ids[-1]])
        for _ in range(i % 4):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
        rows.append(
            (
                i,
                f"{random_text(rng, rng.randint(0, 30))} “{', '.join(words).upper()}”\n{shared_prefix} {random_text(rng, 9)}",
            )
        )
    shingle_counts = Counter(shingle for words in items for shingle in shingles(words))

    def compute_similarity(item, window):
        weights = {
            shingle: math.log1p(len(items) / shingle_counts[shingle])
            for shingle in shingles(item)
        }
        return sum(weights.get(shingle, 0) for shingle in shingles(window)) / sum(
            weights.values()
        )

    def compute_max_similarity(doc_id):
        words = tokenize_words(rows[doc_id][1])
        item = items[source_item_ids[doc_id]]
        return max(
            compute_similarity(item, words[start : start + len(item)])
            for start in range(40)
        )

    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in enumerate(items)]
    )
    leaks = collect_sorted_rows(find_leaks(documents(spark, rows), benchmark_df))
    for doc_id, item_id, start, end, similarity in leaks:
        assert item_id == source_item_ids[doc_id] and similarity >= 0.8
        assert similarity == pytest.approx(
            compute_similarity(
                items[item_id], tokenize_words(rows[doc_id][1])[start:end]
            )
        )
    flagged_ids = {row[0] for row in leaks}
    expected_ids = {
        doc_id for doc_id, _ in rows if compute_max_similarity(doc_id) >= 0.8
    }
    assert flagged_ids >= set(range(0, 300, 4))
    assert len(flagged_ids & expected_ids) >= 0.95 * len(expected_ids) > 120
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, rows), benchmark_df, part_bytes=4_000)
        )
        == leaks
    )


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_matches_brute_force_on_truncated_and_block_edited_copies(spark, threshold):
    # The benchmark items and their edited copies are synthetic.
    rng = random.Random(9)
    shared_prefix = random_words(rng, 12)
    items = [random_words(rng, length) for length in (5, 9, 20, 24, 32, 40, 48, 59)]
    items += [shared_prefix + random_words(rng, length) for length in (0, 3, 8, 20)] + [
        random_words(rng, 7) * 4
    ]
    tokenized_docs = []
    for i in range(650):
        words = list(items[i % len(items)])
        edit_size = rng.randint(0, len(words) // 4)
        pos = rng.choice(
            [0, len(words) - edit_size, rng.randint(0, len(words) - edit_size)]
        )
        words[pos : pos + edit_size] = random_words(
            rng, rng.choice([0, edit_size, edit_size + 1])
        )
        prefix, suffix = (random_words(rng, rng.choice([0, 3, 25])) for _ in range(2))
        tokenized_docs.append((prefix + words + suffix) * rng.choice([1, 1, 2]))

    shingle_counts = Counter(shingle for item in items for shingle in shingles(item))
    expected = []
    for item_id, item in enumerate(items):
        weights = {
            shingle: math.log1p(len(items) / shingle_counts[shingle])
            for shingle in shingles(item)
        }
        for doc_id, words in enumerate(tokenized_docs):
            windows = [words[start : start + len(item)] for start in range(len(words))]
            overlap_weights = [
                math.fsum(weights.get(shingle, 0) for shingle in shingles(window))
                for window in windows
            ]
            if (
                similarity := round(max(overlap_weights) / sum(weights.values()), 9)
            ) >= threshold:
                start = overlap_weights.index(max(overlap_weights))
                expected.append(
                    (
                        doc_id,
                        item_id,
                        start,
                        start + len(windows[start]),
                        pytest.approx(similarity),
                    )
                )

    docs = documents(spark, enumerate(map(" ".join, tokenized_docs)))
    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark(spark, enumerate(map(" ".join, items))), threshold)
    )
    assert len(leaks) == len(expected) > 100
    assert leaks == sorted(expected)


def test_handles_edge_case_rows_and_long_text(spark):
    rng = random.Random(8)
    item = random_words(rng, 16)
    text = " ".join(item)
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(1, text), (1, text), (None, text), (2, None), (3, "yes")])
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, " ".join(item[:8])),
        (5, " ".join(item[8:])),
    ]
    contaminated_rows = [
        (6, f"{text} {text}"),
        (6, f"{text} {text}"),
        (7, f"{random_text(rng, 2**18 - 5)} {text}"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text), *clean_rows, *contaminated_rows])
    )

    leaks = collect_sorted_rows(
        find_leaks(docs, benchmark_df), "item_id", "doc_id", "start_word"
    )
    assert leaks == [
        (item_id, *location)
        for item_id in (None, 1)
        for location in [(None, 0), (6, 0), (6, 0), (7, 2**18 - 5)]
    ]
    expected_df = with_conflicting_columns(
        documents(spark, [(None, text), *clean_rows])
    )
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark_df)
    ) == collect_sorted_rows(expected_df)
    assert (
        find_leaks(docs, benchmark(spark, [])).isEmpty()
        and find_leaks(documents(spark, []), benchmark_df).isEmpty()
    )


def test_query_finds_all_verbatim_copies(spark, sample_dir):
    doc_rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    item_rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "benchmark"), "item_id", "text"
    )
    verbatim_pairs = {
        (doc_id, item_id)
        for doc_id, text in doc_rows
        for item_id, item in item_rows
        if item in text
    }
    assert verbatim_pairs and verbatim_pairs <= set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
    )
