"""Tests for reading directories of edge-case files. All malformed content is synthetic."""

from __future__ import annotations

import csv
import io
import os
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from balancete.jobs import downloads
from balancete.plans.deliveries import audit_registry_files
from balancete.sources import file_tasks
from balancete.sources.delimited import DelimitedFiles
from balancete.sources.folders import list_files
from balancete.sources.tables import read_table
from tests.helpers import (
    make_zip_archive,
    assert_same_rows,
    make_file_row,
    make_df,
    write_files,
)


def stage_delimited_files(spark, **contents: bytes | str) -> DelimitedFiles:
    files = [
        make_file_row(f"{name}.csv", content) for name, content in contents.items()
    ]
    return DelimitedFiles.plain(make_df(spark, "registry_files", files)).staged()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["a", "é", " ", ";", '"', '"', "\n", "\r\n"])),
    st.integers(3, 12),
)
def test_record_splitting_is_independent_of_block_boundaries(chunks, block_bytes):
    body = "".join(chunks)
    with mock.patch.multiple(file_tasks, BLOCK_BYTES=block_bytes, PIECE_CHARS=4):
        _, *blocks = file_tasks.record_blocks(
            make_file_row("a.csv", f"h\n{body}"), None, ";", False
        )
    read_csv = partial(csv.reader, delimiter=";")
    *expected, last_record = filter(
        None, read_csv(io.StringIO(f"{body}\nEND", newline=""))
    )
    chunks = [block for block in blocks if block.get("fault") == "open_quote"]
    complete_records = [
        record for block in blocks if block not in chunks for record in block["records"]
    ]
    assert [next(read_csv([record])) for record in complete_records] == expected
    unclosed_row_numbers = {block["first_row_no"] for block in chunks}
    assert unclosed_row_numbers == (
        set() if last_record == ["END"] else {len(expected) + 1}
    )
    raw = "".join(block["records"][0] for block in chunks)
    assert (
        body.endswith(raw)
        and [*read_csv(io.StringIO(f"{raw}\nEND", newline=""))][-1] == last_record
    )


def test_reads_only_top_level_csv_files(spark, tmp_path):
    names = [
        "1.csv",
        "a b+%20é.csv",
        "_x.csv",
        ".y.csv",
        "2.CSV",
        "3.txt",
        "_sub/in/4.csv",
    ]
    folder = write_files(
        tmp_path / "cadastro é", dict.fromkeys(names, "uf\nSP") | {"empty.csv": ""}
    )
    os.utime(f"{folder}/1.csv", (0, datetime(2024, 5, 6, 7, tzinfo=UTC).timestamp()))
    files_df = list_files(spark, folder)
    assert files_df.where("path = '1.csv'").first().modified_at == datetime(
        2024, 5, 6, 7
    )
    statuses = ["loaded"] * 4 + ["ignored"] * 3 + ["no_header"]
    audit_df = audit_registry_files(files_df).select("path", "status")
    assert_same_rows(audit_df, zip([*names, "empty.csv"], statuses))


def test_maps_fields_by_header_and_preserves_text(spark):
    staged_files = stage_delimited_files(
        spark,
        one='﻿ A ;b\r\n"x ""q"";\ny";007\r\n\r\n3\r\n4;5;\r\n',
        two="B;A\nb2; a\r2 ",
        three='A;C\n5" disk;"NA"\n"cut',
    )
    records_df, columns = staged_files.all_records(["a"])
    assert columns == ["a", "b", "c"]
    assert_same_rows(
        records_df.select("row_no", *columns),
        [
            (1, 'x "q";\ny', "007", None),
            (2, "3", None, None),
            (1, " a\r2 ", "b2", None),
            (1, '5" disk', None, None),
        ],
    )
    assert_same_rows(
        staged_files.rejects().select("row_no", "reason", "raw"),
        [(3, "too_many_fields", "4;5;"), (2, "open_quote", '"cut')],
    )


def test_encoding_detection_includes_last_byte_of_large_file(spark):
    text = (
        "a;b\n"
        + "".join(f'{n};"line\nbreak"\n' for n in range(1, 100_000))
        + "100000;NÃ"
    )
    records_df = stage_delimited_files(
        spark, utf=text, latin=text.encode("latin-1")
    ).records(["a", "b"])
    counts_df = records_df.where("row_no = a").groupBy("b").count()
    assert_same_rows(counts_df, [("line\nbreak", 2 * 99_999), ("NÃ", 2)])


def test_prefixes_reserved_header_names(spark):
    records_df, _ = stage_delimited_files(
        spark, a="id;file_id;row_no;;_x;`a.b`\n1;2;3;4;5;6"
    ).all_records(["uf"])
    actual = records_df.drop("origin", "member", "source_file", "uf").first().asDict()
    columns = ["file_id", "file_file_id", "file_row_no", "file_", "file__x", "`a.b`"]
    assert actual == {"row_no": 1} | dict(zip(columns, "123456"))


def test_unclosed_quote_in_large_file_yields_one_chunked_reject(spark):
    trailing_text = "more;lines\n" * 500_000
    staged_files = stage_delimited_files(
        spark,
        unclosed=f'a;b\n1;2\n3;"{trailing_text}',
        closed=f'a;b\n4;"{trailing_text}"\n5;6',
    )
    chunks = staged_files.rejects().sort("piece").collect()
    assert {(chunk.row_no, chunk.reason) for chunk in chunks} == {(2, "open_quote")}
    assert "".join(chunk.raw for chunk in chunks) == f'3;"{trailing_text}'
    assert max(len(chunk.raw) for chunk in chunks) < 2.1 * file_tasks.PIECE_CHARS
    assert_same_rows(
        staged_files.counts().select("n_accepted", "n_rejected"), [(1, 1), (2, 0)]
    )
    assert_same_rows(
        staged_files.records(["b"]).select("b"), [("2",), (trailing_text,), ("6",)]
    )


def test_rejects_multi_character_delimiter(spark):
    with pytest.raises(ValueError, match="one character"):
        DelimitedFiles.plain(make_df(spark, "registry_files", []), ";;")


def test_storage_error_is_not_reported_as_corrupt_archive():
    class FailingStream(io.BytesIO):
        def readinto(self, buffer):
            raise OSError("connection reset")

    filesystem = mock.Mock(
        open_input_file=lambda path: FailingStream(make_zip_archive(("a.csv", "a\n1")))
    )
    with mock.patch.object(
        file_tasks, "_open_system", return_value=(filesystem, "a.zip")
    ):
        with pytest.raises(file_tasks.StorageError):
            list(file_tasks.record_blocks({"location": "a.zip"}, ".csv", ";", False))


def test_unpack_prevents_path_traversal_and_name_collisions(spark, tmp_path):
    long_name = "n" * 300 + ".csv"
    archives = {
        "1.zip": make_zip_archive(
            ("m.csv", "NÃO\r\n".encode("latin-1")), ("../../up.csv", "up")
        ),
        "2.zip": make_zip_archive(
            ("m.csv", "first"), ("m.csv", "﻿NÃO\r\n"), (long_name, "long")
        ),
        "3.zip": "<html>not found</html>",
    }
    files_df = list_files(spark, write_files(tmp_path / "in", archives))
    output_dir = tmp_path / "saída"
    downloads.unpack(files_df, str(output_dir))
    members = downloads.unpack(files_df, str(output_dir)).collect()
    unpacked_contents = {
        (row.member, row.is_copy): Path(output_dir, "files", row.unpacked_path)
        .read_bytes()
        .decode()
        for row in members
    }
    assert unpacked_contents == {
        ("m.csv", False): "NÃO\r\n",
        ("m.csv", True): "NÃO\r\n",
        ("../../up.csv", False): "up",
        (long_name, False): "long",
    }
    assert sorted(tmp_path.rglob("*.csv")) == sorted(output_dir.glob("files/*/*"))
    assert (
        read_table(spark, f"{output_dir}/corrupt_archives").first().source_file
        == "3.zip"
    )
