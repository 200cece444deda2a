"""Test the distributed Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpus import (
    documents,
    random_words,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.good_turing import compute_discounts
from tillbook.llm.katz import (
    PartitionConfig,
    fit_and_score,
    fit_katz,
    load_katz,
    score_documents,
)

START, END = object(), object()


def tokens(text):
    return [
        START,
        *re.findall(r"[^ \t-\r]+", (text or "").encode().lower().decode()),
        END,
    ]


def fit_reference_model(texts, order, min_count):
    ngram_counts = Counter(
        tuple(doc_tokens[pos : pos + n])
        for doc_tokens in map(tokens, texts)
        for n in range(1, order + 1)
        for pos in range(len(doc_tokens) - n + 1)
    )
    event_counts = {
        ngram: count for ngram, count in ngram_counts.items() if ngram != (START,)
    }
    ngram_counts[()] = sum(
        count for ngram, count in event_counts.items() if len(ngram) == 1
    )
    counts_of_counts = Counter(
        (len(ngram), count) for ngram, count in event_counts.items()
    )
    discounts = {
        n: compute_discounts([counts_of_counts[n, count] for count in range(7)])
        for n in range(1, order + 1)
    }
    next_word_probs = defaultdict(dict)
    for ngram, count in event_counts.items():
        if len(ngram) == 1 or count >= min_count:
            next_word_probs[ngram[:-1]][ngram[-1]] = (
                count - discounts[len(ngram)][min(count, 6)]
            ) / ngram_counts[ngram[:-1]]

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(context[1:], word) for word in next_word_probs[context])
            if context
            else 0
        )
        return (1 - sum(next_word_probs[context].values())) / (1 - lower_order_mass)

    def probability(context, word):
        return next_word_probs[context].get(word) or backoff_weight(context) * (
            probability(context[1:], word) if context else 1
        )

    def score(text):
        doc_tokens = tokens(text)
        contexts = [
            tuple(doc_tokens[max(pos - order + 1, 0) : pos])
            for pos in range(1, len(doc_tokens))
        ]
        return sum(map(math.log10, map(probability, contexts, doc_tokens[1:])))

    return score


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    vocabulary = random_words(random.Random(0), 1500)
    weights = [rank**-1.2 for rank in range(1, len(vocabulary) + 1)]
    return [
        rng.choice(" \n\t").join(rng.choices(vocabulary, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


TRAINING_TEXTS = generate_zipf_texts(1, 300) + [
    None,
    "",
    "The THE the <S> </S> É é",
    "same words " * 40,
    "same words " * 40,
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("katz") / "model")
    fit_katz(
        with_conflicting_columns(
            documents(spark, [(None, text) for text in TRAINING_TEXTS])
        ),
        folder=model_dir,
    )
    return load_katz(spark, model_dir)


def test_discounts_match_good_turing_and_reserve_singleton_mass():
    counts_of_counts = [0, 10_000, 3_000, 1_400, 800, 520, 360]
    discounts = compute_discounts(counts_of_counts)
    assert discounts[1] == pytest.approx(1 - (2 * 0.3 - 0.216) / (1 - 0.216))
    assert sum(
        discounts[count] * counts_of_counts[count] for count in range(1, 6)
    ) == pytest.approx(counts_of_counts[1])
    assert all(0 < discount < 1 for discount in compute_discounts([0] * 7)[1:])


def test_scores_match_reference_on_edge_case_rows_and_long_text(spark, model):
    rows = list(
        enumerate(
            TRAINING_TEXTS[-40:]
            + generate_zipf_texts(2, 40)
            + [" ".join(generate_zipf_texts(3, 4_000)), "never seen words"]
        )
    )
    rows = [(None, "the same"), (-1, "the same"), (-1, "the same"), *rows]
    actual = collect_sorted_rows(
        score_documents(with_conflicting_columns(documents(spark, rows)), model),
        "doc_id",
        "score",
    )
    score = fit_reference_model(TRAINING_TEXTS, 3, 2)
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in rows]
    assert [value for _, value in actual] == pytest.approx(
        [score(text) for _, text in rows], rel=1e-6
    )


def test_conditional_probabilities_sum_to_one(spark, model):
    top_words = [
        word
        for word, _ in Counter(" ".join(TRAINING_TEXTS[:300]).split()).most_common(3)
    ]
    contexts = [
        "",
        top_words[0],
        f"{top_words[0]} {top_words[1]}",
        f"{top_words[2]} {top_words[0]}",
        "same words",
        "unseen context",
    ]
    next_words = [
        "",
        "an-unknown-word",
        *{word for text in TRAINING_TEXTS for word in tokens(text)[1:-1]},
    ]
    rows = [
        (context_id, f"{context} {word}")
        for context_id, context in enumerate(contexts)
        for word in next_words
    ]
    totals = Counter()
    for row in score_documents(documents(spark, rows), model, per_token=True).collect():
        totals[row.doc_id] += 10 ** row.token_scores[len(contexts[row.doc_id].split())]
    assert list(totals.values()) == pytest.approx([1.0] * len(contexts), abs=1e-6)


def test_unpruned_4gram_model_matches_reference_with_multilevel_fan_out(spark):
    partition_config = PartitionConfig(block_bytes=6_000, fan_out=3)
    sharded_model = fit_katz(
        documents(spark, enumerate(TRAINING_TEXTS)),
        order=4,
        min_count=1,
        sizes=partition_config,
    )
    assert sharded_model.n_shards > partition_config.fan_out**2
    texts = TRAINING_TEXTS[:100] + generate_zipf_texts(4, 100)
    actual = collect_sorted_rows(
        score_documents(
            documents(spark, enumerate(texts)), sharded_model, sizes=partition_config
        ),
        "doc_id",
        "score",
    )
    assert [value for _, value in actual] == pytest.approx(
        list(map(fit_reference_model(TRAINING_TEXTS, 4, 1), texts)), rel=1e-6
    )


@pytest.mark.parametrize(
    "training, held_out",
    [
        (TRAINING_TEXTS, TRAINING_TEXTS[-9:] + generate_zipf_texts(5, 80)),
        ([], ["two words"]),
    ],
)
def test_fit_and_score_matches_unpruned_reference(spark, training, held_out):
    input_dfs = documents(spark, enumerate(training)), documents(
        spark, enumerate(held_out, len(training))
    )
    scores_df, _ = fit_and_score(*input_dfs, sizes=PartitionConfig(block_bytes=12_000))
    expected = list(map(fit_reference_model(training, 3, 1), training + held_out))
    assert [
        value for _, value in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=1e-6)


def test_handles_empty_inputs(spark, model):
    assert score_documents(documents(spark, []), model).isEmpty()
    empty_model = fit_katz(documents(spark, []), order=2)
    assert collect_sorted_rows(
        score_documents(documents(spark, [(1, "two words")]), empty_model)
    ) == [(1, 3, 0, 0.0, 0.0)]


def test_query_returns_exact_counts_and_holds_out_one_seventh(spark, sample_dir):
    texts = dict(
        collect_sorted_rows(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    unigram_counts = Counter(
        word
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
        for word in tokens(text)[1:]
    )
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    total_tokens = unigram_counts.total()
    for row in actual:
        training_counts = [
            unigram_counts[word] for word in tokens(texts[row.doc_id])[1:]
        ]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(training_counts),
            sum(map(bool, training_counts)),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
                for count in training_counts
            )
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def test_query_keeps_singleton_ngrams(spark, tmp_path):
    rows = list(enumerate(TRAINING_TEXTS))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    score = fit_reference_model(
        [text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 7 != 2],
        3,
        1,
    )
    actual = collect_sorted_rows(
        queries.language_model_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert [value for _, value in actual] == pytest.approx(
        list(map(score, TRAINING_TEXTS)), rel=1e-6
    )
