"""Byte-exact round-trip tests for writing, normalising and reading WARC archives. Corrupt archives are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    sort_rows,
    collect_sorted_rows,
    table,
    with_conflicting_columns,
)
from tillbook.llm import queries
from tillbook.llm.warc import (
    list_archives,
    normalise_archives,
    read_records,
    write_archives,
)
from tillbook.llm.warc_records import create_archive, format_record, parse_fields

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def members(index_df):
    """Decompress and yield each indexed record, asserting that it is exactly one gzip member."""
    for path, offset, length in collect_sorted_rows(
        index_df, "path", "offset", "length"
    ):
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(
            Path(path.removeprefix("file:")).read_bytes()[offset : offset + length]
        )
        assert decompressor.eof and not decompressor.unused_data


def test_archived_pages_returns_all_pages_with_revisits_for_duplicate_payloads(
    spark, tmp_path
):
    html_by_id = {
        5: "same",
        3: "same",
        8: None,
        7: "",
        9: RECORD_LIKE_PAYLOAD,
        -1: "x" * 5_000_000,
    }
    html_by_id |= {page_id: "popular" for page_id in range(100, 400)}
    rows = [
        (page_id, [None, "", "http://example.org/é a\r\nB: c"][page_id % 3], html)
        for page_id, html in html_by_id.items()
    ]
    rows += [(None, None, "same"), rows[0], rows[1]]
    with_conflicting_columns(pages(spark, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, text in html_by_id.items()
            if (text or "") == (html or "")
        )
        type_and_ref = (
            ("response", None)
            if page_id in (canonical_id, None)
            else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    assert collect_sorted_rows(
        queries.archived_pages(spark, str(tmp_path))
    ) == sort_rows(build_expected_row(*row) for row in rows)


def test_payloads_round_trip_and_only_large_duplicates_become_revisits(spark, tmp_path):
    rows = [
        (1, "http://a.example", "hi"),
        (2, None, "hi"),
        (3, None, RECORD_LIKE_PAYLOAD),
        (4, None, RECORD_LIKE_PAYLOAD),
    ]
    archives_df = write_archives(
        pages(spark, rows), str(tmp_path / "with space"), min_revisit_bytes=3
    )
    index_df = normalise_archives(archives_df, str(tmp_path / "members"))
    assert collect_sorted_rows(
        read_records(index_df), "page_id", "url", "payload", "refers_to"
    ) == [
        (1, "http://a.example", b"hi", None),
        (2, "urn:page:2", b"hi", None),
        (3, "urn:page:3", RECORD_LIKE_PAYLOAD.encode(), None),
        (4, "urn:page:4", None, 3),
    ]
    headers = {
        header["warc-page-id"]: header
        for header in (
            parse_fields(record.split(b"\r\n\r\n")[0]) for record in members(index_df)
        )
    }
    assert headers["4"]["warc-refers-to"] == headers["3"]["warc-record-id"]
    with pytest.raises(FileExistsError):
        normalise_archives(archives_df, str(tmp_path / "members"))


def test_external_archives_are_normalised_losslessly_to_one_gzip_member_per_record(
    spark, tmp_path
):
    blocks = [
        b"software: test",
        b"",
        random.Random(9).randbytes(3_000_000),
        b"\r\n\r\n",
    ]
    records = [
        format_record(
            {"warc-type": "resource", "WARC-Record-ID": f"<urn:x:{n}>"}, block
        )
        for n, block in enumerate(blocks)
    ]
    raw_warc = b"".join(records)
    contents = {
        "one": gzip.compress(raw_warc),
        "two": gzip.compress(raw_warc[:99]) + gzip.compress(raw_warc[99:]),
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "same name.warc.gz").write_bytes(content)

    archives_df = list_archives(spark, str(tmp_path / "in"))
    index_df = normalise_archives(
        archives_df.union(archives_df).union(table(spark, [(None,)], path=pa.string())),
        str(tmp_path / "out"),
    )
    assert list(members(index_df)) == records * 2
    assert [
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").glob("*.gz")
    ] == [raw_warc] * 2
    assert (
        collect_sorted_rows(
            read_records(index_df.filter("record_id = '<urn:x:3>'")), "payload"
        )
        == [(blocks[3],)] * 2
    )


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(format_record({}, b"whole"))[:-12],
        gzip.compress(format_record({}, b"cut off")[:-6]),
        gzip.compress(b"text"),
    ],
    ids=["stream cut off", "record cut off", "no record"],
)
def test_corrupt_archive_error_includes_file_name(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="DamagedArchive: .*bad.warc.gz"):
        normalise_archives(list_archives(spark, str(tmp_path)), str(tmp_path / "out"))


def test_interrupted_write_preserves_existing_archive(tmp_path):
    path = tmp_path / "part.warc.gz"
    with create_archive(str(path)) as file:
        file.write(b"complete")
    with pytest.raises(KeyboardInterrupt), create_archive(str(path)) as file:
        file.write(b"half")
        raise KeyboardInterrupt
    assert path.read_bytes() == b"complete"


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = write_archives(pages(spark, []), str(tmp_path / "streams"))
    assert read_records(
        normalise_archives(archives_df, str(tmp_path / "members"))
    ).isEmpty()
