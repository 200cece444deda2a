"""Score toxicity with a weighted lexicon, matched by an Aho-Corasick automaton on folded (normalised) text.

A text's *density* is the total weight of its matched terms divided by its word count. Its score is
``density / (density + threshold)``, so it reaches 0.5 at the lexicon's threshold.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.llm.documents import select_id_and_text, text_or_empty
from tillbook.llm.folding import fold
from tillbook.llm.staging import staging_area

# Allowlist of harmless phrases that contain an otherwise abusive word.
EXCEPTION_PHRASES = (
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "fool proof",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing term added to every word count, so that a single match does not dominate a very short text.
_EXTRA_WORDS = 50

# A stem is a prefix of one of these lengths that is followed by several distinct characters in toxic texts.
_STEM_LENGTHS = range(4, 11)
_MIN_ENDINGS = 3

_MATCHES_TYPE = pa.struct([("density", pa.float64()), ("terms", pa.list_(pa.string()))])


@dataclass(frozen=True)
class Lexicon:
    """Weighted words, phrases and stems (ending in ``*``). Matches inside a longer term or an exception are ignored."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    threshold: float = 0.005

    def automaton(self) -> ahocorasick.Automaton:
        """Build the automaton. Patterns are folded and space-padded so that they match only at word boundaries."""
        automaton = ahocorasick.Automaton()
        for term, weight in {
            **self.weights,
            **dict.fromkeys(self.exceptions, 0.0),
        }.items():
            if folded := fold(term):
                pattern = f" {folded}" if term.endswith("*") else f" {folded} "
                automaton.add_word(pattern, (len(pattern), term, weight))
        automaton.make_automaton()
        return automaton


def _match_terms(
    automaton: ahocorasick.Automaton, folded_text: str
) -> tuple[float, list[str]]:
    """Return the density of a folded text and the distinct terms that contribute to it."""
    matches = automaton.iter(f" {folded_text} ") if len(automaton) else ()
    total_weight, terms, max_end = 0.0, set(), -1
    for end, (_, term, weight) in sorted(
        matches, key=lambda match: (match[0] - match[1][0], -match[0])
    ):
        if end > max_end and weight:
            total_weight += weight
            terms.add(term)
        max_end = max(max_end, end)
    return total_weight / (folded_text.count(" ") + 1 + _EXTRA_WORDS), sorted(terms)


def _match_lexicon(text: Column, lexicon: Lexicon) -> Column:
    @F.arrow_udf("density double, terms array<string>")
    def match(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pa.array(
                [_match_terms(automaton, fold(text.as_py())) for text in texts],
                _MATCHES_TYPE,
            )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return match.asNondeterministic()(text)


def _with_toxicity_scores(
    documents: DataFrame, passthrough_col: Column, lexicon: Lexicon
) -> DataFrame:
    matched = documents.select(
        passthrough_col, _match_lexicon(text_or_empty(), lexicon).alias("matches")
    )
    score = F.col("matches.density") / (F.col("matches.density") + lexicon.threshold)
    return matched.withColumns({"score": score, "terms": F.col("matches.terms")}).drop(
        "matches"
    )


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the matched ``terms`` for each input row, without a shuffle.

    The score depends only on the text, so null ids, duplicate rows and other columns do not affect it. Null or
    empty text scores 0, long texts are not truncated, and empty input returns no rows.
    """
    return _with_toxicity_scores(documents, F.col("doc_id"), lexicon)


def drop_toxic(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the rows that score below 0.5, with all their columns. Rows exactly at the threshold are dropped."""
    return (
        _with_toxicity_scores(documents, F.struct("*").alias("row"), lexicon)
        .filter(F.col("score") < 0.5)
        .select("row.*")
    )


def _fold_text_column(text: Column) -> Column:
    @F.arrow_udf("string")
    def fold_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fold(text.as_py()) for text in texts], pa.string())

    return fold_batch(text)


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count the occurrences of each ``word`` in ``toxic`` and ``clean`` examples.

    Toxic counts are capped by the number of distinct neighbouring words and discounted for repeated contexts.
    Otherwise duplicates and near-duplicates of one toxic text would flag every rare word in it as toxic.
    """

    def group_by_word(df: DataFrame) -> GroupedData:
        tokenized = df.filter(F.col("text") != "").select(
            F.split("text", " ").alias("words")
        )
        return tokenized.select(
            "words", F.posexplode("words").alias("position", "word")
        ).groupBy("word")

    neighbours = [
        F.coalesce(F.get("words", F.col("position") + offset), F.lit(""))
        for offset in (-1, 1)
    ]
    discounted_count = F.pow(F.least(*map(F.count_distinct, neighbours)), 2) / F.count(
        "*"
    )
    toxic_counts = group_by_word(examples.filter("toxic").distinct()).agg(
        F.ceil(discounted_count).alias("toxic")
    )
    clean_counts = group_by_word(examples.filter("NOT toxic")).agg(
        F.count("*").alias("clean")
    )
    return toxic_counts.join(clean_counts, "word", "full").fillna(0)


def _count_stem_occurrences(word_counts: DataFrame) -> DataFrame:
    """Sum the counts of the words that extend each stem."""
    length = F.col("length")
    exploded = word_counts.withColumn(
        "length", F.explode(F.lit(list(_STEM_LENGTHS)))
    ).filter(length < F.length("word"))
    n_endings = F.size(
        F.collect_set(F.when(F.col("toxic") > 0, F.substring("word", length + 1, 1)))
    )
    return (
        exploded.groupBy(F.concat(F.left("word", length), F.lit("*")).alias("word"))
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            n_endings.alias("endings"),
        )
        .filter(F.col("endings") >= _MIN_ENDINGS)
        .drop("endings")
    )


def _compute_term_weights(
    word_counts: DataFrame, min_ratio: float, min_evidence: float, max_terms: int
) -> dict[str, float]:
    """Weight each term by its log-scaled toxic-to-clean frequency ratio."""
    toxic_total, clean_total = word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not toxic_total or not clean_total:
        return {}
    ratio = F.col("toxic") / toxic_total / ((F.col("clean") + 1) / clean_total)
    terms = word_counts.unionByName(_count_stem_occurrences(word_counts)).withColumn(
        "evidence", F.col("toxic") * F.log(ratio)
    )
    candidates = terms.filter(
        (ratio >= min_ratio) & (F.col("evidence") >= min_evidence)
    )
    top_terms = candidates.orderBy(F.desc("evidence"), "word").limit(max_terms)
    return dict(top_terms.select("word", F.log1p(ratio / min_ratio)).collect())


def _find_best_threshold(examples: DataFrame, lexicon: Lexicon) -> float:
    """Find the threshold with the fewest misclassifications. Rounding densities to 1% leaves a few hundred buckets."""
    density = F.zeroifnull(
        F.exp(F.round(F.log(_match_lexicon(F.col("text"), lexicon)["density"]), 2))
    )
    scored = examples.select(
        density.alias("density"), F.when(F.col("toxic"), 1).otherwise(-1).alias("vote")
    )
    buckets = {0.0: 0, **dict(scored.groupBy("density").sum("vote").collect())}
    densities, votes = np.array(sorted(buckets.items())).T
    # Classifying a bucket as clean adds its toxic examples to the error count and subtracts its clean ones.
    last_clean = np.argmin(np.cumsum(votes)[:-1]) if len(buckets) > 1 else None
    return (
        lexicon.threshold
        if last_clean is None
        else float(densities[last_clean : last_clean + 2].mean())
    )


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 50_000,
    min_ratio: float = 20.0,
    min_evidence: float = 13.0,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Learn terms, weights and the threshold from documents that have a ``toxic`` label (1 or 0) in ``labels``.

    At most ``max_examples`` labelled ids are sampled by hash. A word or stem becomes a term if it is at least
    ``min_ratio`` times as frequent in toxic text as in clean text, and its evidence (toxic count times the log of
    that ratio) is at least ``min_evidence``. The top ``max_terms`` by evidence are kept, in folded form.

    Null labels and ids are skipped, and an id with conflicting labels is treated as toxic. The lexicon is empty
    unless both classes have examples.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = select_id_and_text(documents).join(F.broadcast(sample), "doc_id")
    with staging_area(documents.sparkSession) as stage:
        examples = stage(
            labelled.select("toxic", _fold_text_column(F.col("text")).alias("text"))
        )
        weights = _compute_term_weights(
            stage(_count_word_occurrences(examples)), min_ratio, min_evidence, max_terms
        )
        lexicon = Lexicon(weights, tuple(exceptions))
        return replace(lexicon, threshold=_find_best_threshold(examples, lexicon))
