"""Detect licence notices using a positional index of their rarest words.

1. Compute the IDF of each template word from its document frequency.
2. Index each template by the two highest-IDF words of its rarest key phrase (the anchor), with their offsets in it.
3. Join the documents' words to the index. Each matching posting implies a start position for the anchor, and
   a candidate is a start position on which all of a template's postings agree.
4. Verify that the anchor matches exactly at that position, and that the other key phrases occur nearby.

A notice must contain its key phrases, so the index has no false negatives. Only candidates and their context
windows are shuffled.
"""

import math
import string
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import select_key_and_text
from tillbook.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate
from tillbook.operators.frames import with_columns_evaluated_once

_INDEXED_WORDS = 2


def _tokenize_documents(documents: DataFrame) -> DataFrame:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)
    return with_columns_evaluated_once(
        select_key_and_text(documents), {"words": words}
    ).drop("text")


def _compute_idf(
    tokenized: DataFrame, templates: Sequence[LicenseTemplate]
) -> dict[str, float]:
    """Compute the IDF of each template word over all documents. Collects one row per template word."""
    vocabulary = sorted({word for template in templates for word in template.words})
    # Add an empty-string sentinel to every document, so that its frequency is the total document count.
    terms = F.array_append(F.array_intersect("words", F.lit(vocabulary)), "")
    doc_freqs = dict(
        tokenized.select(F.explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p((doc_freqs.get("", 0) + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _build_template_index(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float], slack: int
) -> tuple[pa.Table, pa.Table]:
    """Return the postings of the indexed words, and the metadata for verifying and scoring each template."""
    postings, metadata = [], []
    for template_id, template in enumerate(templates):
        phrases = template.key_phrases
        if not phrases or not all(words for _, words in phrases):
            raise ValueError(
                f"A template needs key phrases with words in them: {template.wording!r}"
            )
        anchor_start, anchor = max(
            phrases, key=lambda phrase: sorted(map(idf.get, phrase[1]), reverse=True)
        )
        offsets = sorted(range(len(anchor)), key=lambda offset: -idf[anchor[offset]])[
            :_INDEXED_WORDS
        ]
        window = {
            "size": len(anchor),
            "before": anchor_start + slack,
            "after": len(template.words) - anchor_start + slack,
        }
        postings += [
            {
                "word": anchor[offset],
                "template": template_id,
                "offset": offset,
                **window,
            }
            for offset in offsets
        ]

        vocabulary = sorted(set(template.words))
        total_idf = sum(map(idf.get, vocabulary))
        metadata.append(
            {
                "template": template_id,
                "label": template.label,
                "n_postings": len(offsets),
                "anchor": anchor,
                "key_phrases": [f" {' '.join(words)} " for _, words in phrases],
                "shares": [
                    {"word": word, "share": idf[word] / total_idf}
                    for word in vocabulary
                ],
            }
        )
    return pa.Table.from_pylist(postings), pa.Table.from_pylist(metadata)


def _find_candidates(tokenized: DataFrame, postings: pa.Table) -> DataFrame:
    """Count the matching postings per document, ``template`` and ``start``, and include the surrounding words.

    Every document gets at least one row, with a null template if necessary.
    """
    tokens = tokenized.select(
        "document", "words", F.posexplode_outer("words").alias("position", "word")
    )
    candidate_tokens = tokens.filter(
        F.col("word").isin(postings["word"].to_pylist())
        | (F.zeroifnull("position") == 0)
    )
    hits = candidate_tokens.join(
        F.broadcast(tokenized.sparkSession.createDataFrame(postings)), "word", "left"
    )

    def slice_words(begin: Column, end: Column) -> Column:
        begin = F.greatest(begin, F.lit(0))
        return F.slice("words", (begin + 1).cast("int"), (end - begin).cast("int"))

    start = F.col("position") - F.col("offset")
    candidates = hits.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        "template",
        start.alias("start"),
        slice_words(start, start + F.col("size")).alias("found"),
        slice_words(start - F.col("before"), start + F.col("after")).alias("around"),
        "offset",
    )
    return candidates.groupBy(*candidates.columns[:-1]).agg(
        F.size(F.collect_set("offset")).alias("n_agreeing")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    slack: int = 8,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_words`` and its ``notices``, sorted by position.

    Each notice has ``start``, the zero-based word position of its rarest key phrase; the index of its
    ``template``; that template's ``label``; and a ``score``, the IDF-weighted fraction of the template's words that
    are present. A match may extend up to ``slack`` words beyond the template on either side.

    A null or empty text has no words and no notices. Texts are never truncated, and all templates that match at
    the same position are listed. A null id is treated like any other id. Rows with the same id and text are
    deduplicated. Other columns are ignored, and empty input returns no rows.
    """
    tokenized = _tokenize_documents(documents)
    postings, metadata = _build_template_index(
        templates, _compute_idf(tokenized, templates), slack
    )
    candidates = _find_candidates(tokenized, postings).join(
        F.broadcast(documents.sparkSession.createDataFrame(metadata)),
        "template",
        "left",
    )

    context = F.concat(F.lit(" "), F.array_join("around", " "), F.lit(" "))
    is_match = (
        (F.col("n_agreeing") == F.col("n_postings"))
        & (F.col("found") == F.col("anchor"))
        & F.forall("key_phrases", lambda phrase: F.contains(context, phrase))
    )
    matched_weights = F.filter(
        "shares", lambda entry: F.array_contains("around", entry["word"])
    )
    score = F.round(
        F.aggregate(
            matched_weights, F.lit(0.0), lambda acc, entry: acc + entry["share"]
        ),
        6,
    )
    notice = F.when(
        is_match, F.struct("start", "template", "label", score.alias("score"))
    )
    return (
        candidates.groupBy("document", "n_words")
        .agg(F.sort_array(F.collect_list(notice)).alias("notices"))
        .select("document.doc_id", "n_words", "notices")
    )
