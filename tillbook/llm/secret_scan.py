"""Find credentials with regular expressions, using a trigram index to prefilter the texts for each pattern.

The index is sharded by document, as in code search engines: each task builds an inverted index of the texts it
reads, so posting lists are intersected locally and nothing is shuffled.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slices_by_weight
from tillbook.llm.documents import text_or_empty
from tillbook.llm.trigrams import TrigramIndex, trigram_query

_MAX_SHARD_BYTES = 4 << 20
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class SecretRule(NamedTuple):
    """A regex rule, matched in ASCII mode. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of widely used keys and tokens.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]{3,}@"),
)

RULES = GENERIC_RULES + FORMAT_RULES


def _find_secret_spans(text: Column, rules: Sequence[SecretRule]) -> Column:
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    queries = [trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*[query.trigrams for query in queries])

    def scan_shard(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        index = TrigramIndex(texts, trigrams)
        strings = texts.to_pylist()
        spans = [[] for _ in strings]
        for rule, pattern, query in zip(rules, patterns, queries):
            for row in index.search(query).tolist():
                for match in pattern.finditer(strings[row]):
                    if len(match[rule.group] or "") >= rule.min_length:
                        spans[row].append((rule.kind, *match.span()))
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]

    @F.arrow_udf("array<struct<kind string, start long, end long>>")
    def scan(texts: pa.Array) -> pa.Array:
        shards = slices_by_weight(pc.binary_length(texts).to_numpy(), _MAX_SHARD_BYTES)
        return pa.array(
            [spans for shard in shards for spans in scan_shard(texts[shard])],
            _SPANS_TYPE,
        )

    return scan(text)


def scan_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Return one row per input row: ``doc_id`` and its ``secrets``, each with ``kind``, ``start`` and ``end``.

    Each rule yields its leftmost non-overlapping matches, and a rule without required trigrams scans every text.
    A span covers the whole match, in code points with an exclusive end. Spans are sorted by start, with ties
    broken by rule order.

    A null or empty text has no secrets, and long texts are never truncated. Null ids and duplicate rows get no
    special handling, other columns are ignored, and empty input returns no rows.
    """
    return documents.select(
        "doc_id", _find_secret_spans(text_or_empty(), rules).alias("secrets")
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``. Overlapping secrets share one mask; null texts stay null."""

    def mask_spans(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_spans, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    return documents.withColumn(
        "text", redact("text", _find_secret_spans(text_or_empty(), rules))
    )
