"""Predefined queries that apply the corpus operators to a directory of Parquet tables."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_leaks
from tillbook.llm.jaccard_join import jaccard_join
from tillbook.llm.katz import fit_and_score
from tillbook.llm.license_templates import SHORT_STATEMENTS
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import dedup_lines
from tillbook.llm.packing import pack_documents
from tillbook.llm.secret_scan import GENERIC_RULES, scan_secrets
from tillbook.llm.top_k import quantize, top_k
from tillbook.llm.toxicity import Lexicon, learn_lexicon, score_toxicity
from tillbook.llm.warc import normalise_archives, read_records, write_archives
from tillbook.session import create_scratch_dir, short_lived_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the path of the 50k byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _concat_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the long runs of lines that occur earlier in the corpus."""
    deduplicated = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_removed", F.size("removed_lines"))


# Like the other SQL statements in this module, this assumes ids are unique and non-null.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, text, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), numbered AS (
    SELECT doc_id, generate_subscripts(lines, 1) - 1 AS number,
        regexp_replace(unnest(lines), '^[\s\v]+|[\s\v]+$', '', 'g') AS line
    FROM split
), filled AS (
    SELECT doc_id, number, row_number() OVER onwards AS place, list(line) OVER onwards AS ahead
    FROM numbered WHERE line <> ''
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), runs AS (
    SELECT doc_id, place, unnest([ahead[:n] FOR n IN generate_series(1, len(ahead))]) AS run FROM filled
), repeats AS (
    SELECT * FROM runs WHERE len(run) = 3 OR length(array_to_string(run, '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), deleted AS (
    SELECT doc_id, number, if(lead(place) OVER onwards = place + 1, lead(number) OVER onwards, number + 1) AS stop
    FROM (SELECT DISTINCT doc_id, unnest(range(place, place + len(run))) AS place FROM repeats)
    JOIN filled USING (doc_id, place)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), removed AS (
    SELECT doc_id, flatten(list(range(number, stop) ORDER BY number))::INT[] AS numbers FROM deleted GROUP BY doc_id
)
SELECT doc_id,
    CASE WHEN numbers IS NULL THEN text ELSE coalesce(
        array_to_string([lines[n + 1] FOR n IN range(len(lines)) IF NOT list_contains(numbers, n)], chr(10)), ''
    ) END AS text,
    len(lines)::INT AS n_lines, coalesce(numbers, []) AS removed_lines, len(removed_lines)::INT AS n_removed
FROM split LEFT JOIN removed USING (doc_id)
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences in each document.

    The base columns cover the three most common statements, while ``labels`` covers all notices.
    """
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(SHORT_STATEMENTS)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_labels(F.col("base.label")).alias("base_labels"),
        _concat_labels(F.col("notices.label")).alias("labels"),
        F.zeroifnull(F.array_max("notices.score")).alias("score"),
    )


def toxicity_lexicon(documents: DataFrame, data_dir: str) -> Lexicon:
    """Train a lexicon on four fifths of the labels, holding out the rest for testing."""
    return learn_lexicon(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~_in_fold(0, 5)),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, toxicity_lexicon(documents, data_dir)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _concat_labels(F.col("terms")).alias("terms"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Katz trigram model trained on six of seven folds, and with a unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 7)
    scores, estimator = fit_and_score(
        documents.filter(~is_held_out), documents.filter(is_held_out)
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(estimator.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, by inner product after quantization."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, plus counts and a digest of the generic rule matches."""
    generic_kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all (document, benchmark item) pairs where the document contains the item."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace each piece's token ids with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<u4")
        offsets = ids.offsets.to_pylist()
        return pa.array(
            np.array(
                [
                    zlib.crc32(values[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                np.int64,
            )
        )

    return pieces.withColumn("ids", checksum("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return each piece's position and checksum."""
    return _with_checksums(
        pack_documents(
            read_table(spark, data_dir, "documents"), default_tokenizer_file()
        )
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise them, and read each page's record back through the index."""
    output_dir = create_scratch_dir(spark)
    with short_lived_folder(spark) as temp_dir:
        archives = write_archives(
            read_table(spark, data_dir, "pages"), f"{temp_dir}/streams"
        )
        index = normalise_archives(archives, f"{output_dir}/archives")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_records(index, with_payload=False).select(*columns)


# The digest is re-encoded 20 bits at a time: five hexadecimal digits become four base32 digits.
PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::BIGINT >> (15 - n % 4 * 5)) & 31) + 1
        ] FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type, nullif(original, page_id) AS refers_to
FROM payloads
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count, using Jaccard >= 0.8 on five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        lower(coalesce(text, '')), '[^\x00-\x2F\x3A-\x60\x7B-\xBF\x{2000}-\x{207F}\x{3000}-\x{303F}]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[n:n + 4] FOR n IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM worded
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner FROM sized own JOIN sized other USING (shingle)
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
), reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON reached.partner = links.doc_id
)
SELECT doc_id, class_id, n_links, min(doc_id) OVER (PARTITION BY words) AS copy_of
FROM worded
JOIN (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id) USING (doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
