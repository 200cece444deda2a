"""Tests that trigram index pruning has no false negatives. All keys, tokens and passwords are fake test data."""

import hashlib
import random
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    random_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tillbook.llm.__main__ import main
from tillbook.llm.secret_scan import RULES, redact_secrets, scan_secrets
from tillbook.llm.trigrams import MATCH_ALL, TrigramIndex, trigram_query

EXAMPLES = {
    "assign": "API_Key' = \"not-a-real-value",
    "access": "AKIA" + "X" * 14,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 10,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Authorization: Bearer " + "X" * 16,
    "url_password": "://user:xxxx@",
}

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "ab",
            "abc",
            "Bca",
            "é",
            "[ab]",
            "[a-c]",
            "[^a]",
            ".",
            r"\w",
            r"\b",
            "(?=a)",
            "(?<!b)",
        ]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: f"({pair[0]}|{pair[1]})"),
        st.builds(
            "(?:{}){}".format,
            inner,
            st.sampled_from(["?", "*", "+", "{2}", "{4,}", "{0}"]),
        ),
        inner.map(lambda pattern: f"(?i:{pattern})"),
    ),
    max_leaves=7,
)
TEXTS = [
    "".join(random.Random(seed).choices("aaabbcABé ", k=seed % 11))
    for seed in range(600)
]


def find_candidates(pattern, texts):
    query = trigram_query(pattern)
    return set(TrigramIndex(pa.array(texts), query.trigrams).search(query).tolist())


@settings(deadline=None, database=None, max_examples=300, derandomize=True)
@given(PATTERNS)
def test_trigram_query_has_no_false_negatives(pattern):
    assert find_candidates(pattern, TEXTS) >= {
        row for row, text in enumerate(TEXTS) if re.search(pattern, text, re.ASCII)
    }


def test_trigram_query_prunes_unless_no_trigram_is_required():
    texts = ["an apikey", "an API_KEY", "an api-key", "the token", "the toke", ""]
    assert find_candidates(r"(token|api_?key) *=", texts) == {0, 1, 3}
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_each_rule_matches_its_example_at_code_point_offsets(spark):
    assert list(EXAMPLES) == [rule.kind for rule in RULES]
    secrets_df = scan_secrets(
        documents(
            spark,
            [(n, f"é😀 {example}") for n, example in enumerate(EXAMPLES.values())],
        )
    )
    assert collect_sorted_rows(secrets_df) == [
        (n, [(kind, 3, 3 + len(example))])
        for n, (kind, example) in enumerate(EXAMPLES.items())
    ]


def brute_force(doc_id, text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assign_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    spans = [
        [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
    ]
    serialized_spans = ",".join(span for *_, span in sorted(sum(spans, [])))
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_secret_scan_cli_matches_brute_force(spark, tmp_path):
    rng = random.Random(6)
    fragments = [
        "token",
        "ToKen=",
        "to\N{KELVIN SIGN}en=",
        "secret: ",
        "passwd'",
        " = ",
        "AKIA",
        "X7X7X7X",
        "0123abcd",
        "0123456",
        " ",
        "é",
        "\n",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(400)
    ]
    rows += [(400, None), (401, f"{random_text(rng, 800_000)} password={'f' * 16}")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    main(["secret_scan", "--data", str(tmp_path), "--output", str(tmp_path / "found")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "found"))) == [
        brute_force(*row) for row in rows
    ]


def test_redact_and_scan_handle_null_empty_and_duplicate_rows(spark):
    text_with_secrets = f"a token={'f' * 16} b {EXAMPLES['access']}"
    df = with_conflicting_columns(
        documents(
            spark,
            [(None, text_with_secrets), (1, None), (2, ""), (3, "fine"), (3, "fine")],
        )
    )
    expected_df = documents(
        spark,
        [(None, "a [SECRET] b [SECRET]"), (1, None), (2, ""), (3, "fine"), (3, "fine")],
    )
    assert collect_sorted_rows(redact_secrets(df)) == collect_sorted_rows(
        with_conflicting_columns(expected_df)
    )
    assert [len(secrets) for _, secrets in collect_sorted_rows(scan_secrets(df))] == [
        3,
        0,
        0,
        0,
        0,
    ]
    assert scan_secrets(documents(spark, [])).isEmpty()
