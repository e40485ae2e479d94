"""Tests for loading and recovering CSV exports. The files are synthetic, and most are deliberately malformed."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.mart import jobs
from tallyhouse.schema import CSV_HEADERS, RAW_COLUMNS
from tallyhouse.sources.export_files import (
    validate_files,
    extract_valid_records,
    read_sales_csv,
)
from tallyhouse.sources.landing_folder import list_exports, load_exports
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import (
    to_csv_text,
    make_df,
    make_file_record,
    sale,
    write_data_folder,
)

HEADERS = list(CSV_HEADERS)
EDGE_CASE_VALUES = [
    " padded ",
    "null",
    "NA",
    'say "hi"; bye',
    '"',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "#",
    "x" * 300_000,
]
ROWS = [
    sale(label, country=label, total_rebill_amount=label) for label in EDGE_CASE_VALUES
]
EXPECTED_ROWS = [tuple(row.get(name) for name in RAW_COLUMNS) for row in ROWS]


def reference_rescued_records(file_id: int, content: bytes) -> list[tuple]:
    """Return a file's recoverable records according to Python's CSV reader, or an empty list if it loads normally."""
    is_utf8 = content.decode("utf-8", "ignore").encode() == content
    encoding = (
        "utf-16le"
        if content.startswith(b"\xff\xfe")
        else "utf-8" if is_utf8 else "windows-1251"
    )
    text = content.decode(encoding, "replace").removeprefix("\ufeff")
    for delimiter in ";,":
        header, *records = list(
            filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
        ) or [[]]
        valid_records = [
            dict(zip(header, record))
            for record in records
            if len(record) == len(HEADERS)
        ]
        loads_normally = (encoding, delimiter, len(valid_records)) == (
            "utf-8",
            ";",
            len(records),
        )
        if sorted(header) == sorted(HEADERS) and not loads_normally:
            return [
                (
                    file_id,
                    encoding,
                    delimiter,
                    *[record[name] or None for name in HEADERS],
                )
                for record in valid_records
            ]
    return []


@pytest.mark.parametrize(
    "content",
    [
        to_csv_text(ROWS).encode(),
        to_csv_text(ROWS, line_end="\r\n").encode("utf-8-sig"),
        to_csv_text(ROWS, headers=HEADERS[::-1]).removesuffix("\n").encode(),
        f"\n\r\n{to_csv_text(ROWS)}\n\n".encode(),
    ],
    ids=["plain", "mark and CRLF", "reordered without final break", "empty lines"],
)
def test_valid_files_load_with_values_unchanged(spark, content):
    validated = validate_files(
        make_df(spark, "export_files", [make_file_record(1, content)])
    )
    assert collect_rows(extract_valid_records(validated), *RAW_COLUMNS) == EXPECTED_ROWS


def test_rejected_files_are_listed_with_reason_and_not_loaded(spark, tmp_path):
    valid_csv = to_csv_text([sale("R1")])
    statuses = {
        valid_csv.encode() + b"\xff": "bad_encoding",
        valid_csv.encode("utf-16"): "bad_encoding",
        b"": "empty",
        "\r\n".encode("utf-8-sig"): "empty",
        valid_csv.replace("Country", "country").encode(): "bad_header",
        valid_csv.replace("Country", "Source").encode(): "bad_header",
        valid_csv.replace(";", ",").encode(): "bad_header",
        f"{valid_csv} \n".encode(): "bad_record",
        f"{valid_csv}{';' * 21}".encode(): "bad_record",
    }
    files = [
        make_file_record(file_id, content)
        for file_id, content in enumerate([*statuses, valid_csv.encode()])
    ]
    raw = jobs.load_export_files(spark, write_data_folder(tmp_path, export_files=files))
    assert collect_rows(raw, "file_id", "reference_id") == [(len(statuses), "R1")]
    assert sorted(
        collect_rows(spark.table("refused_files"), "file_id", "verdict")
    ) == list(enumerate(statuses.values()))


def test_per_record_read_matches_whole_file_read(spark, awkward_dir, tmp_path):
    valid_csv = to_csv_text([sale("R1", country="Відділ \U0001f600")])
    texts = [
        to_csv_text(ROWS),
        to_csv_text(ROWS, HEADERS[::-1], line_end="\r\n"),
        f"\n\r\n{valid_csv}\r\n\n",
        to_csv_text([]),
    ]
    texts += ["", "\r\n", f"{valid_csv} \n", f"{valid_csv}{';' * 21}", f"{valid_csv};"]
    texts += [valid_csv.replace("Reference ID", '"Reference ID"')]
    contents = [
        text.encode(encoding) for text in texts for encoding in ("utf-8", "utf-8-sig")
    ]
    contents += [
        valid_csv.encode("utf-16"),
        *pq.read_table(f"{awkward_dir}/export_files.parquet")["content"].to_pylist(),
    ]
    for number, content in enumerate(contents):
        (tmp_path / f"export [{number}] 5%+.csv").write_bytes(content)
    whole_file, per_record = (
        load_exports(list_exports(spark, str(tmp_path)), size).toArrow()
        for size in (10**9, 0)
    )
    assert_same_rows(per_record, whole_file)
    statuses = dict(collect_rows(whole_file, "file_name", "verdict"))
    assert set(statuses.values()) == {
        "ok",
        "empty",
        "bad_encoding",
        "bad_header",
        "bad_record",
    }
    assert statuses[f"export [{contents.index(b'')}] 5%+.csv"] == "empty"


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_recovery_matches_python_csv_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = collect_rows(
        pq.read_table(f"{data_dir}/export_files.parquet"), "file_id", "content"
    )
    expected = Counter(
        record for file in files for record in reference_rescued_records(*file)
    )
    assert (
        Counter(collect_rows(jobs.recover_refused_files(spark, data_dir))) == expected
    )


def test_recovery_replaces_undecodable_bytes_and_reports_unrecoverable_data(
    spark, tmp_path
):
    contents = [
        to_csv_text([sale("Відділ?")]).encode("cp1251").replace(b"?", b"\x98"),
        f"{to_csv_text([sale('R2')], delimiter=',')}too,short\n".encode("utf-16"),
        b"not an export",
    ]
    data_dir = write_data_folder(
        tmp_path, export_files=[make_file_record(*file) for file in enumerate(contents)]
    )
    recovered = jobs.recover_refused_files(spark, data_dir)
    assert sorted(collect_rows(recovered, "file_id", "reference_id")) == [
        (0, "Відділ\ufffd"),
        (1, "R2"),
    ]
    assert collect_rows(
        spark.table("damaged_records"), "file_id", "record_no", "record"
    ) == [(1, 2, "too,short")]
    assert collect_rows(spark.table("unreadable_files"), "file_id") == [(2,)]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_read_sales_csv_preserves_values(spark, tmp_path, encoding):
    (tmp_path / "export.csv").write_bytes(to_csv_text(ROWS).encode(encoding))
    assert collect_rows(read_sales_csv(spark, str(tmp_path))) == EXPECTED_ROWS


def test_read_sales_csv_normalizes_quoted_line_breaks_in_crlf_file(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(to_csv_text(ROWS, line_end="\r\n").encode())
    expected = [
        tuple(cell and cell.replace("\r\n", "\n") for cell in row)
        for row in EXPECTED_ROWS
    ]
    assert collect_rows(read_sales_csv(spark, str(tmp_path))) == expected


@pytest.mark.parametrize(
    "text",
    [to_csv_text([sale("R1")], headers=HEADERS[::-1]), f"{to_csv_text([])}too;short\n"],
)
def test_read_sales_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match="export.csv"):
        read_sales_csv(spark, str(tmp_path)).collect()
