"""Whole-file and multi-split reads match Python's CSV reader. All exports are synthetic."""

import csv
import gzip
import io
import random

import pytest

from ledgersift.preprocessing.jobs import preprocess_exports
from ledgersift.sources.exports import ACCOUNTS_EXPORT, MOVEMENTS_EXPORT, read_export
from ledgersift.sources.quarantine import load_exports
from ledgersift.sources.records import POSITION, MalformedExportError, read_records
from tests.support import LARGE_INPUT_CONF, assert_same_rows, collect_records, settings
from tests.test_preprocessing import ACCOUNT_FILE, MOVEMENT_FILE

SPLIT_BYTES = 300


@pytest.fixture
def tiny_splits(spark):
    conf = {
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.files.openCostInBytes": "1",
        "spark.sql.files.maxPartitionNum": "6",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, conf):
        yield


@pytest.fixture(params=["whole", "split"])
def either_size(request):
    if request.param == "split":
        request.getfixturevalue("tiny_splits")


def make_random_export(seed, fragments, quoting=csv.QUOTE_MINIMAL, line_end="\n"):
    rng, buffer = random.Random(seed), io.StringIO()
    writer = csv.writer(buffer, delimiter=";", quoting=quoting, lineterminator=line_end)
    writer.writerow(["ID", "A", "B"])
    for row_id in range(400):
        fields = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(2)]
        writer.writerow([row_id, *fields[: rng.choice([1, 2, 2, 2])]])
        buffer.write(line_end * (rng.random() < 0.03))
    return buffer.getvalue()


def parse_with_python_csv(text):
    _, *rows = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    return [tuple(value or None for value in [*row, "", ""][:3]) for row in rows]


def read_in_file_order(spark, path):
    rows = read_export(spark, str(path), with_position=True).rows.collect()
    return [tuple(row)[:-1] for row in sorted(rows, key=lambda row: row[POSITION])]


EDGE_CASE_FRAGMENTS = ["x", "ñ", " ", ";", '"', "\n", "\r\n", "\n\n", '";"', "\\", "#"]
EXPORTS = {
    "no quotes": make_random_export(1, ["x", "ñ", " ", "\\"]),
    "quotes without line breaks": make_random_export(2, ["x", ";", '"']),
    "rare line breaks": make_random_export(3, ["word"] * 60 + ["\n", '"']),
    "frequent line breaks": make_random_export(4, EDGE_CASE_FRAGMENTS),
    "everything quoted": "\N{BYTE ORDER MARK}"
    + make_random_export(5, EDGE_CASE_FRAGMENTS, csv.QUOTE_ALL, "\r\n"),
    "a line break in the header": '\nID;"A\na";B\n' + "1;x;y\n" * 99,
    "CR line ends": "ID;A;B\r" + '1;x;y\r2;"a\rb\r\nc";"d\ne"\r\r' * 50,
    "CRLF inside quotes": "ID;A;B\r\n" + '1;"a\r\nb";y\r\n' * 100,
    "LF header, CRLF records": "ID;A;B\n" + "1;x;y\r\n" * 100,
    "records equal to the header": "ID;A;B\nID;A;B\n1;x;y\n" * 50,
    "stray quotes": "ID;A;B\n" + '1;5" disk;x\n2;"a\n;b";6"\n' * 60,
    "a field over many splits": 'ID;A;B\n1;x;y\n2;"'
    + "3;plain;line\n" * 200
    + '";z\n4;x;y',
}


@pytest.mark.parametrize("name", EXPORTS)
def test_records_and_order_match_python_csv(
    spark, either_size, as_if_large, tmp_path, name
):
    path = tmp_path / "export.csv"
    path.write_bytes(EXPORTS[name].encode())
    assert read_in_file_order(spark, path) == parse_with_python_csv(EXPORTS[name])


def test_records_spanning_every_split_boundary_do_not_skew_partitions(
    spark, tiny_splits, as_if_large, tmp_path
):
    path = tmp_path / "export.csv"
    text = "ID;A;B\n" + ('1;"' + "x\n" * 103 + '";y\n') * 60
    path.write_text(text)
    assert read_in_file_order(spark, path) == parse_with_python_csv(text)
    records_df = read_records(
        spark, str(path), "\n", multi_line=True, with_position=False
    )
    assert max(records_df.rdd.glom().map(len).collect()) < 20


def test_reads_part_files_and_rejects_header_mismatch(spark, either_size, tmp_path):
    parts = [
        make_random_export(6, EDGE_CASE_FRAGMENTS),
        "ID;A;B",
        make_random_export(7, EDGE_CASE_FRAGMENTS),
    ]
    for part_index, text in enumerate(parts):
        (tmp_path / f"part-{part_index}.csv").write_bytes(text.encode())
    assert read_in_file_order(spark, tmp_path) == [
        row for text in parts for row in parse_with_python_csv(text)
    ]

    (tmp_path / "part-3.csv").write_text("ID;B;A\n1;2;3")
    with pytest.raises(MalformedExportError, match="different headers"):
        read_export(spark, str(tmp_path))


@pytest.mark.parametrize("multi_line", [True, False])
def test_rejects_unclosed_quote(spark, either_size, tmp_path, multi_line):
    path = tmp_path / "export.csv"
    path.write_text('ID;A;B\n1;"x;y\n' + "2;x;y\n" * 200)
    with pytest.raises(MalformedExportError, match="never closed"):
        read_export(spark, str(path), multi_line)


def test_reads_gzipped_export(spark, tmp_path):
    path = tmp_path / "an export.csv.gz"
    path.write_bytes(gzip.compress(EXPORTS["frequent line breaks"].encode()))
    assert read_in_file_order(spark, path) == parse_with_python_csv(
        EXPORTS["frequent line breaks"]
    )


def test_overlong_records_raise_or_are_quarantined(spark, either_size, tmp_path):
    overlong = "001;20251222;;9;+;PAGO;BIZUM;T;;CC"
    output_dir = tmp_path / "out"
    (tmp_path / ACCOUNTS_EXPORT).write_bytes(ACCOUNT_FILE.encode())
    (tmp_path / MOVEMENTS_EXPORT).write_bytes(
        f"{MOVEMENT_FILE}{overlong}\n{overlong}".encode()
    )
    with pytest.raises(MalformedExportError, match="2 records .* more fields"):
        preprocess_exports(spark, str(tmp_path), str(output_dir))
    assert not output_dir.exists()

    tables = preprocess_exports(
        spark, str(tmp_path), str(output_dir), overlong="quarantine"
    )
    assert tables.transactions.n_written == 7
    assert tables.transactions.n_dropped == {
        "overlong": 2,
        "orphan": 1,
        "incomplete": 2,
    }
    quarantined_df = spark.read.parquet(f"{output_dir}/overlong_records.parquet")
    assert quarantined_df.collect() == [(overlong, MOVEMENTS_EXPORT)] * 2


def test_malformed_records_are_quarantined_with_positions(spark, either_size, tmp_path):
    overlong = "1;2;3;4;5;6;7;8;9;"
    unclosed = '1;"never closed' + "\n2;x" * 100
    (tmp_path / ACCOUNTS_EXPORT).write_text("")
    (tmp_path / MOVEMENTS_EXPORT).write_text(
        f'{MOVEMENT_FILE}\n1;"a\nb"\n{overlong}\n{unclosed}'
    )
    with settings(spark, LARGE_INPUT_CONF):
        quarantined_df = load_exports(spark, str(tmp_path), f"{tmp_path}/out").drop(
            "file_id", "kind"
        )
    assert sorted(quarantined_df.collect()) == [
        (12, 15, "too_many_fields", 10, overlong),
        (13, 16, "unclosed_quote", None, unclosed),
    ]
    report_df = spark.read.parquet(f"{tmp_path}/out/files.parquet").drop(
        "file_id", "missing"
    )
    assert sorted(report_df.collect()) == [
        ("accounts", "empty", None, None, None),
        ("movements", "malformed", 13, 11, 2),
    ]
    with pytest.raises(MalformedExportError, match=f"{MOVEMENTS_EXPORT}, line 15"):
        load_exports(spark, str(tmp_path), f"{tmp_path}/out", strict=True)


def test_file_is_not_rescanned_after_parsing(spark, tiny_splits, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(EXPORTS["frequent line breaks"].encode())
    export = read_export(spark, str(path))
    path.write_text("")
    assert export.rows.count() == 400


def test_read_fails_if_split_boundaries_change_between_scans(
    spark, tiny_splits, tmp_path
):
    path = tmp_path / "export.csv"
    path.write_bytes(EXPORTS["no quotes"].encode())
    records_df = read_records(
        spark, str(path), "\n", multi_line=True, with_position=False
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES - 1)}):
        with pytest.raises(Exception, match="split differently"):
            records_df.collect()


def test_preprocessing_output_is_independent_of_split_size(spark, request, tmp_path):
    multiline_record = '001;20251222;;9;+;"BIZUM' + "\nDE;ANA" * 80 + '";T;"""a""";CC\n'
    (tmp_path / ACCOUNTS_EXPORT).write_bytes(ACCOUNT_FILE.encode())
    (tmp_path / MOVEMENTS_EXPORT).write_bytes(
        (MOVEMENT_FILE + multiline_record).encode()
    )

    def run_preprocessing(output_subdir):
        tables = preprocess_exports(spark, str(tmp_path), str(tmp_path / output_subdir))
        return collect_records(tables.transactions.rows), collect_records(
            tables.master.rows
        )

    unsplit_tables = run_preprocessing("whole")
    request.getfixturevalue("tiny_splits")
    for split_table, unsplit_table in zip(
        run_preprocessing("split"), unsplit_tables, strict=True
    ):
        assert_same_rows(split_table, unsplit_table)
