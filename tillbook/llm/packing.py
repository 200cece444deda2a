"""Pack tokenized documents into training sequences, ordered by document id, using dynamic programming.

The documents are concatenated into one token stream, which is split into windows. Splitting between documents is
free, between sentences has a small penalty, and inside a long sentence has a larger one. The chosen splits minimise
the padding plus these penalties, all measured in tokens.

The stream is partitioned at document boundaries into segments, each solved exactly by one task. This costs at most
one partly filled window per segment. Planning uses only lengths and sentence ends; token ids are shuffled once.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets, distinct, concat_ranges
from tillbook.llm.documents import select_key_and_text, split_batches
from tillbook.llm.staging import stage
from tillbook.llm.tokenizer import Encoder, Vocabulary, read_vocabulary
from tillbook.llm.words import get_utf8_buffer
from tillbook.operators.ordering import with_running_totals


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting inside a document, measured in padding tokens.

    A sentence longer than ``clause_tokens`` may also be split every ``clause_tokens`` tokens.
    """

    between_sentences: int = 8
    inside_sentence: int = 32
    clause_tokens: int = 16


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost splits among ascending ``positions``, with no gap wider than ``window``.

    The first and last positions are always included. The token count is fixed, so charging each window its full
    size minimises padding. The best previous split is then a sliding-window minimum, which a monotonic queue gives
    in amortised constant time. Ties go to the latest position.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(positions)):
        while positions[queue[0]] < positions[i] - window:
            queue.popleft()
        cost = costs[queue[0]] + window + penalties[i]
        costs.append(cost)
        predecessors.append(queue[0])
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[i] for i in reversed(split_indices)]


def _tokenize_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    """Return each ``document`` key with ``doc_tokens``, its token ``ids`` as bytes and interior ``sentence_ends``."""
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(
        vocabulary._asdict()
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(Vocabulary(**vocab_broadcast.value))
        for batch in split_batches(batches, 16 << 20):
            ids, doc_offsets = encoder.encode(batch["text"])
            sentence_ends = encoder.ends_sentence(ids)
            # Keep the end-of-document token attached to the last sentence.
            sentence_ends[doc_offsets[doc_offsets > 0] - 1] = False
            sentence_ends = np.flatnonzero(sentence_ends)
            list_offsets = np.searchsorted(sentence_ends, doc_offsets)
            sentence_ends += 1 - np.repeat(doc_offsets[:-1], np.diff(list_offsets))

            ids, doc_offsets = np.insert(
                ids, doc_offsets[1:], end_id
            ), doc_offsets + np.arange(len(doc_offsets))
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "doc_tokens": np.diff(doc_offsets),
                    "ids": [
                        token_ids.tobytes()
                        for token_ids in np.split(ids, doc_offsets[1:-1])
                    ],
                    "sentence_ends": pa.ListArray.from_arrays(
                        list_offsets, sentence_ends.astype(np.int32)
                    ),
                }
            )

    schema = "document struct<doc_id long, text_hash long>, doc_tokens long, ids binary, sentence_ends array<int>"
    return select_key_and_text(documents).mapInArrow(tokenize, schema)


def _find_candidate_splits(
    doc_offsets: np.ndarray,
    sentence_ends: np.ndarray,
    window: int,
    penalties: SplitPenalties,
) -> tuple[list[int], list[int]]:
    """Return a segment's candidate split positions in ascending order, and the penalty of each."""
    boundaries = np.sort(np.concatenate([doc_offsets, sentence_ends]))
    step = min(penalties.clause_tokens, window)
    n_clause_splits = (np.diff(boundaries) - 1) // step
    clause_splits = np.repeat(boundaries[:-1], n_clause_splits) + step * concat_ranges(
        1, n_clause_splits
    )

    groups = [doc_offsets, sentence_ends, clause_splits]
    positions = np.concatenate(groups)
    costs = np.repeat(
        [0, penalties.between_sentences, penalties.inside_sentence],
        [len(group) for group in groups],
    )
    order = np.argsort(positions)
    return positions[order].tolist(), costs[order].tolist()


def _plan_pieces(
    lengths: DataFrame, window: int, penalties: SplitPenalties, segment_tokens: int
) -> DataFrame:
    """Compute each piece's range in its document and its position in a sequence, without the token ids."""

    def plan_segment(segment: pa.Table) -> pa.Table:
        segment = segment.sort_by("position").combine_chunks().to_batches()[0]
        doc_offsets = segment["position"][0].as_py() + lengths_to_offsets(
            segment["doc_tokens"].to_numpy()
        )
        ends = segment["sentence_ends"]
        sentence_ends = ends.flatten().to_numpy() + np.repeat(
            doc_offsets[:-1], ends.value_lengths().to_numpy()
        )
        splits = np.array(
            find_optimal_splits(
                *_find_candidate_splits(doc_offsets, sentence_ends, window, penalties),
                window,
            )
        )

        piece_offsets = distinct(np.concatenate([doc_offsets, splits]))
        starts = piece_offsets[:-1]
        doc_indices = np.searchsorted(doc_offsets, starts, side="right") - 1
        sequence_starts = splits[np.searchsorted(splits, starts, side="right") - 1]
        return pa.table(
            {
                "document": segment["document"].take(doc_indices),
                "start": starts - doc_offsets[doc_indices],
                "length": np.diff(piece_offsets),
                "sequence_id": sequence_starts,
                "offset": starts - sequence_starts,
            }
        )

    positions = with_running_totals(lengths, ["doc_tokens"], order=["document"])
    positions = positions.select(
        *lengths.columns,
        (F.col("running_doc_tokens") - F.col("doc_tokens")).alias("position"),
    )
    schema = "document struct<doc_id long, text_hash long>, start long, length long, sequence_id long, offset long"
    return positions.groupBy(F.expr(f"position div {segment_tokens}")).applyInArrow(
        plan_segment, schema
    )


def _decode_token_ids(ids: Column, id_type: np.dtype) -> Column:
    @F.arrow_udf("array<int>")
    def decode(packed_ids: pa.Array) -> pa.Array:
        data, offsets = get_utf8_buffer(packed_ids)
        return pa.ListArray.from_arrays(
            offsets // id_type.itemsize, data.view(id_type).astype(np.int32)
        )

    return decode(ids)


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    end_id: int = 0,
    penalties: SplitPenalties = SplitPenalties(),
    segment_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack documents into sequences of at most ``window`` tokens and return one row per piece.

    A document is tokenized and terminated with ``end_id``, for a total of ``doc_tokens``. A piece is the slice of
    one document that falls in one sequence. It has ``doc_id``, its ``start`` in the document, its ``length`` and
    ``ids``, its ``sequence_id`` and its ``offset`` in that sequence. A sequence's id is its starting offset in the
    token stream. ``tokenizer_file`` is read only on the driver.

    A null or empty text yields only ``end_id``, and long texts are never truncated. Null document ids sort first,
    and texts that share an id are ordered by hash. Rows are deduplicated by id and text. Other columns are
    ignored, and empty input returns no rows. The result does not depend on the partitioning.
    """
    vocabulary = read_vocabulary(tokenizer_file)
    tokens = stage(_tokenize_documents(documents, vocabulary, end_id))
    pieces = stage(
        _plan_pieces(
            tokens.drop("ids").dropDuplicates(["document"]),
            window,
            penalties,
            segment_tokens,
        )
    )

    # Repartition first so that deduplication and the join share one shuffle and one sort.
    token_ids = (
        tokens.drop("sentence_ends")
        .repartition("document")
        .dropDuplicates(["document"])
    )
    width = vocabulary.id_type.itemsize
    piece_bytes = F.substring(
        "ids",
        (F.col("start") * width + 1).cast("int"),
        (F.col("length") * width).cast("int"),
    )
    return token_ids.join(pieces.hint("merge"), "document").select(
        "document.doc_id",
        "start",
        "length",
        _decode_token_ids(piece_bytes, vocabulary.id_type).alias("ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` before padding and piece ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padding = F.array_repeat(F.lit(pad_id), (window - F.col("n_tokens")).cast("int"))
    ids = F.concat(F.flatten("parts.ids"), padding)
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
    )
