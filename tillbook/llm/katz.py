"""Fit a Katz backoff language model to a corpus of any size, and score documents with it.

The model is a table of counts and a table of backoff weights for each order, partitioned into shards by the 64-bit
hash of the whole n-gram. Documents are partitioned into blocks. Blocks and shards exchange messages via shuffles:

- **Counting.** Each block sends its distinct n-grams with their counts. The shards aggregate and store the counts,
  then return the totals to the blocks. One sender of each n-gram is designated its *owner*.
- **Normalising.** Each block uses the totals to compute the probability of every n-gram it owns, and sends the
  per-context sums to the contexts' shards, which derive the backoff weights.
- **Scoring.** Each block looks up its distinct n-grams and evaluates the backoff recursion for each token.

Each block deduplicates its n-grams and contexts before the shuffle, so frequent words and phrases do not create hot
keys. Only the counts of counts are collected to the driver, and no part of the model is broadcast.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import lookup_sorted, group_hashes, run_starts
from tillbook.llm.good_turing import (
    MAX_DISCOUNTED_COUNT,
    Estimator,
    Ngrams,
    log_backoff,
)
from tillbook.llm.ngram_blocks import NO_NGRAM, TokenBlock, build_blocks, start_key
from tillbook.llm.parcels import (
    ADDRESS_FIELDS,
    MESSAGE_SCHEMA,
    ShuffleRouter,
    pack_records,
    records,
    unpack_records,
)
from tillbook.llm.staging import stage, staging_area
from tillbook.operators.frames import get_shuffle_partitions, union_all
from tillbook.session import create_scratch_dir, short_lived_folder
from tillbook.sources import files

_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
_BACKOFF_DTYPE = np.dtype([("key", "<u8"), ("log_backoff", "<f4")])
_REQUEST_DTYPE = np.dtype([*ADDRESS_FIELDS, ("key", "<u8"), ("count", "<u4")])
_RESPONSE_DTYPE = np.dtype(
    [
        *ADDRESS_FIELDS,
        ("count", "<i8"),
        ("log_backoff", "<f4"),
        ("owner", "?"),
        ("wanted", "?"),
    ]
)
_MASS_DTYPE = np.dtype(
    [*ADDRESS_FIELDS, ("n", "u1"), ("key", "<u8"), ("held", "<f8"), ("lower", "<f8")]
)

_SPECTRUM_SIZE = MAX_DISCOUNTED_COUNT + 2


class PartitionConfig(NamedTuple):
    """Partitioning settings. They do not affect the model or the scores."""

    block_bytes: int = 8 << 20
    fan_out: int = 1024


@dataclass(frozen=True)
class KatzModel:
    """A fitted model. Both tables have a row of packed ``records`` per n-gram length ``n`` and shard ``part``."""

    estimator: Estimator
    n_shards: int
    counts: DataFrame
    backoffs: DataFrame


class _ShardExchange:
    """Message routing between a set of blocks and the shards, shared by fitting and scoring."""

    def __init__(self, blocks: DataFrame, n_shards: int, fan_out: int):
        self.n_shards = n_shards
        self.questions = ShuffleRouter(_REQUEST_DTYPE, n_shards, fan_out)
        self.masses = ShuffleRouter(_MASS_DTYPE, n_shards, fan_out)
        self.answers = ShuffleRouter(
            _RESPONSE_DTYPE, (blocks.agg(F.max("part")).first()[0] or 0) + 1, fan_out
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard. Keys are range-partitioned, so ordering responses by shard orders them by key."""
        return (keys >> np.uint64(32)) * np.uint64(self.n_shards) >> np.uint64(32)

    def ask(self, blocks: DataFrame, n: int, with_counts: bool) -> DataFrame:
        """Build requests for each block's distinct n-grams and route them to their shards."""

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part, encoded_block in zip(
                    batch["part"].to_pylist(), batch["documents"]
                ):
                    occurrences = np.sort(TokenBlock(encoded_block).ngrams(n))
                    starts = run_starts(occurrences)
                    keys = occurrences[starts]
                    counts = (
                        np.diff(starts, append=len(occurrences)) if with_counts else 0
                    )
                    requests = records(
                        _REQUEST_DTYPE,
                        len(keys),
                        to=self.shard_of(keys),
                        sender=part,
                        key=keys,
                        count=counts,
                    )
                    yield from self.questions.post(requests).to_batches()

        return self.questions.relayed(blocks.mapInArrow(build_requests, MESSAGE_SCHEMA))

    def reply(self, requests: np.ndarray, **fields) -> pa.Table:
        return self.answers.post(
            records(
                _RESPONSE_DTYPE,
                len(requests),
                to=requests["sender"],
                sender=requests["to"],
                **fields,
            )
        )

    def finish(
        self,
        blocks: DataFrame,
        responses: Sequence[DataFrame],
        process_block: Callable,
        schema: str,
    ) -> DataFrame:
        """Call ``process_block(part, block, ngrams)`` per block, with each order's responses aligned to its tokens."""
        order = len(responses)

        def align_and_process(block_table: pa.Table, messages: pa.Table) -> pa.Table:
            block = TokenBlock(block_table["documents"][0])
            ngrams = []
            for n in range(1, order + 1):
                received = self.answers.receive(messages.filter(pc.field("n") == n))
                key_order = np.argsort(received["sender"], kind="stable")
                fields = [
                    received[name][key_order]
                    for name in ("count", "log_backoff", "owner", "wanted")
                ]
                ngrams.append(Ngrams(block.ranks(n), *fields))
            return process_block(block_table["part"][0].as_py(), block, ngrams)

        tagged_responses = [
            self.answers.relayed(df).withColumn("n", F.lit(n))
            for n, df in enumerate(responses, 1)
        ]
        return (
            _group_by_part(blocks)
            .cogroup(_group_by_part(union_all(tagged_responses)))
            .applyInArrow(align_and_process, schema)
        )


def _group_by_part(df: DataFrame) -> GroupedData:
    """Group by ``part``, assigning parts to tasks round-robin. Hash partitioning would distribute them unevenly."""
    return df.repartitionById(get_shuffle_partitions(df), "part").groupBy("part")


def _count_ngrams(
    blocks: DataFrame,
    exchange: _ShardExchange,
    n: int,
    min_count: int,
    only_for: DataFrame | None,
) -> DataFrame:
    """Return a row per shard with its counts, ``n_tokens`` and ``spectrum``, plus response rows with the last two null."""
    store_all = only_for is None

    def aggregate_counts(messages: pa.Table) -> pa.Table:
        requests = exchange.questions.receive(messages)
        key_order, starts = group_hashes(requests["key"].copy())
        sorted_requests = requests.take(key_order)
        # Requests from ``only_for`` blocks carry no counts. They never become owners and get no response.
        is_lookup_only = sorted_requests["count"] == 0
        keys = sorted_requests["key"][starts]
        senders = np.where(
            is_lookup_only, np.iinfo(np.int32).max, sorted_requests["sender"]
        )
        totals = np.add.reduceat(sorted_requests["count"].astype(np.int64), starts) * (
            keys != NO_NGRAM
        )
        meets_min_count = totals >= min_count
        n_senders = np.diff(starts, append=len(requests))
        is_key_needed = np.logical_or.reduceat(is_lookup_only, starts) | store_all
        should_store = meets_min_count & is_key_needed

        counts, (is_owner, is_needed) = np.empty(len(requests), np.int64), np.empty(
            (2, len(requests)), bool
        )
        is_needed[key_order] = np.repeat(is_key_needed, n_senders)
        counts[key_order] = np.repeat(totals * meets_min_count, n_senders)
        is_owner[key_order] = senders == np.repeat(
            np.minimum.reduceat(senders, starts), n_senders
        )

        event_counts = totals[(keys != start_key()) & (totals > 0)]
        shard = {
            "part": messages["part"][:1],
            "records": [
                pack_records(
                    records(
                        _COUNT_DTYPE,
                        should_store.sum(),
                        key=keys[should_store],
                        count=totals[should_store],
                    )
                )
            ],
            "n_tokens": [event_counts.sum()],
            "spectrum": [
                np.bincount(
                    np.minimum(event_counts, _SPECTRUM_SIZE),
                    minlength=_SPECTRUM_SIZE + 1,
                )
            ],
        }
        fields = {
            "count": counts,
            "owner": is_owner & (counts > 0),
            "wanted": is_needed,
        }
        is_training = requests["count"] > 0
        responses = exchange.reply(
            requests.compress(is_training),
            **{name: values[is_training] for name, values in fields.items()},
        )
        return pa.concat_tables([pa.table(shard), responses], promote_options="default")

    schema = f"{MESSAGE_SCHEMA}, n_tokens long, spectrum array<long>"
    requests_df = exchange.ask(blocks, n, with_counts=True)
    if only_for is not None:
        requests_df = requests_df.unionByName(
            exchange.ask(only_for, n, with_counts=False)
        )
    return _group_by_part(requests_df).applyInArrow(aggregate_counts, schema)


def _compute_backoff_weights(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    exchange: _ShardExchange,
    estimator: Estimator,
) -> DataFrame:
    """Return a row of weights per shard and context length ``n``, for needed contexts with a retained continuation."""

    def compute_context_masses(
        part: int, block: TokenBlock, ngrams: list[Ngrams]
    ) -> pa.Table:
        masses = []
        for n in range(2, len(ngrams) + 1):
            owned_positions = ngrams[n - 1].one_token_of_each_owned()
            owned_positions = owned_positions[ngrams[n - 2].wanted(owned_positions - 1)]
            keys, context_ids = np.unique(
                block.ngrams(n - 1)[owned_positions - 1], return_inverse=True
            )
            seen_mass, lower_order_mass = (
                np.bincount(
                    context_ids, estimator.discounted(m, ngrams, owned_positions)
                )
                for m in (n, n - 1)
            )
            address = {"to": exchange.shard_of(keys), "sender": part}
            masses.append(
                records(
                    _MASS_DTYPE,
                    len(keys),
                    **address,
                    n=n - 1,
                    key=keys,
                    held=seen_mass,
                    lower=lower_order_mass,
                )
            )
        return exchange.masses.post(np.concatenate(masses))

    def normalise(messages: pa.Table) -> pa.Table:
        received = exchange.masses.receive(messages)
        rows = []
        for n in range(1, len(estimator.spectra)):
            masses = received[received["n"] == n]
            keys, context_ids = np.unique(masses["key"], return_inverse=True)
            weights = log_backoff(
                np.bincount(context_ids, masses["held"]),
                np.bincount(context_ids, masses["lower"]),
            )
            packed = pack_records(
                records(_BACKOFF_DTYPE, len(keys), key=keys, log_backoff=weights)
            )
            rows.append(
                pa.table({"part": messages["part"][:1], "records": [packed], "n": [n]})
            )
        return pa.concat_tables(rows)

    mass_messages = exchange.finish(
        blocks, responses, compute_context_masses, MESSAGE_SCHEMA
    )
    return _group_by_part(exchange.masses.relayed(mass_messages)).applyInArrow(
        normalise, f"{MESSAGE_SCHEMA}, n long"
    )


def _build_estimator(counts: Sequence[DataFrame]) -> Estimator:
    spectrum = F.array(
        *[
            F.zeroifnull(F.sum(F.col("spectrum")[count]))
            for count in range(_SPECTRUM_SIZE + 1)
        ]
    )
    totals = [
        table.agg(F.zeroifnull(F.sum("n_tokens")), spectrum).first() for table in counts
    ]
    return Estimator(
        totals[0][0], sum(totals[0][1]), [spectrum for _, spectrum in totals]
    )


def _build_training_exchange(
    blocks: DataFrame, sizes: PartitionConfig
) -> _ShardExchange:
    n_bytes = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / sizes.block_bytes),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    return _ShardExchange(blocks, n_shards, sizes.fan_out)


def _fit(
    blocks: DataFrame,
    exchange: _ShardExchange,
    order: int,
    min_count: int,
    folder: str,
    materialize: Callable[[DataFrame], DataFrame],
    only_for: DataFrame | None = None,
) -> list[DataFrame]:
    """Write the model, or only the entries that the ``only_for`` blocks will look up. Return each order's responses."""
    spark = blocks.sparkSession
    # Process one order at a time, so that only one order's shuffle is on disk.
    counts, responses = [], []
    for n in range(1, order + 1):
        with staging_area(spark) as stage_temp:
            counted = stage_temp(
                _count_ngrams(blocks, exchange, n, min_count if n > 1 else 1, only_for)
            )
            is_response = F.col("n_tokens").isNull()
            counts.append(stage(counted.filter(~is_response), f"{folder}/counts/n={n}"))
            responses.append(
                materialize(counted.filter(is_response).select("part", "records"))
            )
    estimator = _build_estimator(counts)
    stage(
        _compute_backoff_weights(blocks, responses, exchange, estimator),
        f"{folder}/backoffs",
        partition_by=["n"],
    )
    files.write_note(
        spark,
        f"{folder}/model.json",
        json.dumps({"n_shards": exchange.n_shards, **estimator._asdict()}),
    )
    return responses


def fit_katz(
    documents: DataFrame,
    order: int = 3,
    min_count: int = 2,
    folder: str | None = None,
    sizes: PartitionConfig = PartitionConfig(),
) -> KatzModel:
    """Fit a model to every row of ``documents`` and save it to a new ``folder``, by default a scratch directory.

    Texts are split on ASCII whitespace, with A-Z lower-cased and an end token appended. The vocabulary includes
    every word. Following Katz, higher-order n-grams seen fewer than ``min_count`` times are counted but not stored,
    and their probability mass goes to the backoff. Unknown words share the mass discounted from known words.

    A null or empty text contributes only its end token, texts are never truncated, and duplicate rows count each
    time. Ids and other columns are ignored. Empty input produces a model with an empty vocabulary.
    """
    if order < 2 or min_count < 1:
        raise ValueError("order must be at least 2, and min_count at least 1")
    spark = documents.sparkSession
    folder = folder or create_scratch_dir(spark)
    with staging_area(spark) as stage_temp:
        blocks = build_blocks(documents, sizes.block_bytes, stage_temp)
        _fit(
            blocks,
            _build_training_exchange(blocks, sizes),
            order,
            min_count,
            folder,
            stage_temp,
        )
    return load_katz(spark, folder)


def load_katz(spark: SparkSession, folder: str) -> KatzModel:
    """Load the model that :func:`fit_katz` saved to ``folder``."""
    if (metadata_json := files.read_text_file(spark, f"{folder}/model.json")) is None:
        raise FileNotFoundError(f"{folder} holds no complete model")
    metadata = json.loads(metadata_json)
    n_shards = metadata.pop("n_shards")
    tables = [
        spark.read.schema(f"{MESSAGE_SCHEMA}, n long").parquet(f"{folder}/{name}")
        for name in ("counts", "backoffs")
    ]
    return KatzModel(Estimator(**metadata), n_shards, *tables)


def _lookup_ngrams(
    blocks: DataFrame, exchange: _ShardExchange, model: KatzModel, n: int
) -> DataFrame:
    """Return the shard responses with the count and backoff weight of each block's n-grams."""

    def lookup_in_shard(messages: pa.Table, shard: pa.Table) -> pa.Table:
        requests = exchange.questions.receive(messages)
        fields = {}
        keys = requests["key"].copy()
        for name, dtype in (("count", _COUNT_DTYPE), ("log_backoff", _BACKOFF_DTYPE)):
            entries = unpack_records(
                shard.filter(pc.field("field") == name)["records"], dtype
            )
            found, indices = lookup_sorted(entries["key"].copy(), keys)
            fields[name] = np.zeros(len(requests), dtype[name])
            fields[name][found] = entries[name][indices]
        return exchange.reply(requests, **fields)

    tables = {"count": model.counts, "log_backoff": model.backoffs}
    model_df = union_all(
        [table.withColumn("field", F.lit(name)) for name, table in tables.items()]
    )
    shards = _group_by_part(model_df.filter(F.col("n") == n))
    return (
        _group_by_part(exchange.ask(blocks, n, with_counts=False))
        .cogroup(shards)
        .applyInArrow(lookup_in_shard, MESSAGE_SCHEMA)
    )


def _compute_scores(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    exchange: _ShardExchange,
    estimator: Estimator,
    per_token: bool,
) -> DataFrame:
    order = len(responses)

    def score_block(part: int, block: TokenBlock, ngrams: list[Ngrams]) -> pa.Table:
        positions = block.predicted()
        bounds = block.bounds - np.arange(len(block.bounds))
        scores = estimator.log_probability(order, ngrams, positions)
        counts = ngrams[0].count(positions)
        unigram_scores = np.log10(
            (counts + 1) / (estimator.n_tokens + estimator.n_words + 1)
        )
        columns = {
            "doc_id": block.doc_ids,
            "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat(counts > 0, bounds[:-1], dtype=np.int64),
            "unigram_score": np.add.reduceat(unigram_scores, bounds[:-1]),
            "score": np.add.reduceat(scores, bounds[:-1]),
        }
        if per_token:
            columns["token_scores"] = pa.ListArray.from_arrays(bounds, scores)
        return pa.table(columns)

    schema = (
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
    )
    return exchange.finish(
        blocks,
        responses,
        score_block,
        schema + ", token_scores array<double>" * per_token,
    )


def _score_blocks(
    blocks: DataFrame, model: KatzModel, per_token: bool, sizes: PartitionConfig
) -> DataFrame:
    exchange = _ShardExchange(blocks, model.n_shards, sizes.fan_out)
    order = len(model.estimator.spectra)
    with staging_area(blocks.sparkSession) as stage_temp:
        # The highest order has the largest shuffle, so run it first, before staged responses take up disk space.
        responses = [
            stage_temp(_lookup_ngrams(blocks, exchange, model, n))
            for n in range(order, 0, -1)
        ][::-1]
        return stage(
            _compute_scores(blocks, responses, exchange, model.estimator, per_token)
        )


def score_documents(
    documents: DataFrame,
    model: KatzModel,
    per_token: bool = False,
    sizes: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities per input row.

    ``score`` comes from the model, and ``unigram_score`` from a unigram baseline with add-one smoothing.
    ``per_token`` adds ``token_scores``, the per-token log probabilities that sum to ``score``.

    A null or empty text contains only its end token, and texts are never truncated. A row's scores depend only on
    its text, so null ids, duplicate rows and other columns have no effect. Empty input returns no rows.
    """
    with staging_area(documents.sparkSession) as stage_temp:
        return _score_blocks(
            build_blocks(documents, sizes.block_bytes, stage_temp),
            model,
            per_token,
            sizes,
        )


def fit_and_score(
    training: DataFrame,
    held_out: DataFrame,
    order: int = 3,
    sizes: PartitionConfig = PartitionConfig(),
) -> tuple[DataFrame, Estimator]:
    """Fit an unpruned model on ``training``, and return the scores of both inputs and the model's estimator.

    The scores match :func:`fit_katz` with ``min_count=1`` followed by :func:`score_documents`, using much less disk.
    Training texts never back off, so they are scored directly from the totals of the counting pass. Only the model
    entries that the held-out texts look up are written, and they are deleted when the call returns.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = training.sparkSession
    with staging_area(spark) as stage_temp, short_lived_folder(spark) as folder:
        training_blocks, held_out_blocks = (
            build_blocks(df, sizes.block_bytes, stage_temp)
            for df in (training, held_out)
        )
        exchange = _build_training_exchange(
            training_blocks.unionByName(held_out_blocks), sizes
        )
        responses = _fit(
            training_blocks,
            exchange,
            order,
            1,
            folder,
            stage_temp,
            only_for=held_out_blocks,
        )
        model = load_katz(spark, folder)
        scores = stage(
            _compute_scores(
                training_blocks, responses, exchange, model.estimator, per_token=False
            )
        )
        return (
            scores.unionByName(_score_blocks(held_out_blocks, model, False, sizes)),
            model.estimator,
        )
