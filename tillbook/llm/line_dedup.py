"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), in plain Spark SQL.

A run is a sequence of consecutive non-blank lines, compared after trimming whitespace. It *qualifies* if it has at
least ``min_lines`` lines or ``min_chars`` characters. A line is removed if and only if it is in a qualifying run
that also occurs earlier, in the same document or in one with a smaller id. Blank lines between removed lines are
also removed.

1. Hash the lines. A line's window is the shortest qualifying run that starts there, and its minimum hash is a
   fingerprint. Every qualifying run contains a window, so identical qualifying runs always share a fingerprint.
2. Join the positions on fingerprint, and keep those whose fingerprint occurs more than once as seeds.
3. Extend the seeds to the left and right. Positions whose extensions have equal hashes still match. This compares
   all positions of a fingerprint at once, avoiding a quadratic pairwise comparison.
4. Remove all but the first occurrence of each qualifying extension. Overlapping ones cover the whole repeated run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import document_key, select_key_and_text, text_or_empty
from tillbook.llm.groups import with_group_aggregates
from tillbook.llm.staging import stage
from tillbook.operators.frames import with_columns_evaluated_once

MIN_LINES = 3
MIN_CHARS = 200

_WHITE_SPACE = " \t\n\v\f\r"


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each document's non-blank ``lines`` as two hashes, a length and the original zero-based ``number``."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            F.length(line).alias("chars"),
            line_number.alias("number"),
        )

    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    lines = F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line["chars"] > 0
    )
    return select_key_and_text(documents).select("document", lines.alias("lines"))


def _qualifying_run(
    start: Column, length: int, min_lines: int, min_chars: int
) -> Column:
    """Return ``length`` lines from position ``start``, or null if the run is out of bounds or does not qualify."""
    run = F.slice("lines", start + 1, length)
    in_bounds = (start >= 0) & (start + length <= F.size("lines"))
    if length >= min_lines:
        return F.when(in_bounds, run)
    n_chars = sum(F.get("lines", start + offset)["chars"] for offset in range(length))
    return F.when(in_bounds & (n_chars >= min_chars), run)


def _fingerprints(hashed: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the ``position`` and ``fingerprint`` of each line with the leftmost minimum hash of some window."""

    def find_min_position(_: Column, start: Column) -> Column:
        window = F.coalesce(
            *[
                _qualifying_run(start, n, min_lines, min_chars)
                for n in range(1, min_lines + 1)
            ]
        )
        candidates = F.transform(
            window,
            lambda line, offset: F.struct(
                line["hash"], (start + offset).alias("position")
            ),
        )
        return F.array_min(candidates)["position"]

    def build_fingerprint(position: Column) -> Column:
        return F.struct(
            position.alias("position"),
            F.get("lines", position)["hash"].alias("fingerprint"),
        )

    positions = F.array_distinct(
        F.array_compact(F.transform("lines", find_min_position))
    )
    return hashed.select(
        "document", F.inline(F.transform(positions, build_fingerprint))
    )


def _extend_seeds(seeded: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return every qualifying run of up to ``min_lines`` lines that covers one of a document's ``seeds``."""

    def build_run_struct(start: Column, length: int) -> Column:
        run = _qualifying_run(start, length, min_lines, min_chars)
        hashes = [F.xxhash64(run[name]).alias(name) for name in ("hash", "check")]
        return F.when(
            run.isNotNull(),
            F.struct(*hashes, start.alias("start"), run["number"].alias("numbers")),
        )

    def build_runs(length: int) -> Column:
        starts = F.array_distinct(
            F.flatten(
                F.transform("seeds", lambda seed: F.sequence(seed - length + 1, seed))
            )
        )
        return F.array_compact(
            F.transform(starts, lambda start: build_run_struct(start, length))
        )

    return seeded.select(
        "document", F.inline(F.concat(*map(build_runs, range(1, min_lines + 1))))
    )


def _find_repeated_lines(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the line numbers to remove, as ``removed_lines``, for each ``document`` that has any."""
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hashed = stage(_hash_lines(documents))
    fingerprints = _fingerprints(hashed, min_lines, min_chars)
    shared_fingerprints = with_group_aggregates(
        fingerprints, ["fingerprint"], {}, ["document", "position"]
    ).filter("group_size > 1")
    seeds = shared_fingerprints.groupBy("document").agg(
        F.collect_set("position").alias("seeds")
    )

    runs = stage(_extend_seeds(hashed.join(seeds, "document"), min_lines, min_chars))
    location = F.struct("document", "start")
    matched = with_group_aggregates(
        runs, ["hash", "check"], {"earliest": (F.min, location)}, ["document", "start"]
    )
    line = F.struct((F.col("start") + F.col("shift")).alias("position"), "number")
    duplicates = (
        matched.filter((F.col("group_size") > 1) & (location > F.col("earliest")))
        .select("document", "start", F.posexplode("numbers").alias("shift", "number"))
        .groupBy("document")
        .agg(F.collect_set(line).alias("deleted"))
    )

    def include_blank_lines(line: Column, index: Column) -> Column:
        next_line = F.get("sorted", index + 1)
        range_end = F.when(
            next_line["position"] == line["position"] + 1, next_line["number"] - 1
        )
        return F.sequence(line["number"], F.coalesce(range_end, line["number"]))

    line_numbers = F.flatten(F.transform("sorted", include_blank_lines))
    return with_columns_evaluated_once(
        duplicates, {"sorted": F.sort_array("deleted")}
    ).select("document", line_numbers.alias("removed_lines"))


def _strip_repeated_lines(
    documents: DataFrame, passthrough: Column, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each row's ``passthrough`` value as ``carried``, deduplicated ``text``, ``n_lines`` and ``removed_lines``."""
    keyed = documents.select(
        passthrough.alias("carried"), document_key().alias("document"), "text"
    )
    joined = keyed.join(
        _find_repeated_lines(documents, min_lines, min_chars), "document", "left"
    )
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    retained_lines = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_lines
    )
    deduped_text = F.array_join(
        F.transform(retained_lines, lambda line_number: F.get("lines", line_number)),
        "\n",
    )
    return with_columns_evaluated_once(
        joined, {"lines": F.split(text_or_empty(), "\n")}
    ).select(
        "carried",
        F.when(F.size(removed_lines) > 0, deduped_text)
        .otherwise(F.col("text"))
        .alias("text"),
        F.size("lines").alias("n_lines"),
        removed_lines.alias("removed_lines"),
    )


def dedup_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines`` per input row.

    A null or empty text counts as one blank line and is returned unchanged. Texts are never truncated. Null ids
    sort first, and texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document: they get the same result and do not count as duplicates of each other. Other columns are ignored, and
    empty input returns no rows.
    """
    return _strip_repeated_lines(
        documents, F.col("doc_id"), min_lines, min_chars
    ).withColumnRenamed("carried", "doc_id")


def drop_repeated_lines(
    documents: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, preserving all columns and dropping documents that become blank."""
    deduped = _strip_repeated_lines(
        documents, F.struct("*").withField("text", F.lit("")), min_lines, min_chars
    )
    became_blank = (F.size("removed_lines") > 0) & (
        F.btrim("text", F.lit(_WHITE_SPACE)) == ""
    )
    updated = deduped.select(
        F.explode(
            F.when(
                ~became_blank,
                F.array(F.col("carried").withField("text", F.col("text"))),
            )
        )
    )
    return updated.select("col.*")
