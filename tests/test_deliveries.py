"""Test CSV ingestion against Python's csv module. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from ledgersift.models.training import RiskModel
from ledgersift.plans import models, preprocessing
from ledgersift.preprocessing.jobs import preprocess_deliveries
from ledgersift.schema import ACCOUNTS, MOVEMENTS
from ledgersift.sources import deliveries
from ledgersift.sources.exports import normalize_header
from ledgersift.sources.tables import small_table
from tests.banks import write_bank
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_records,
    run_reference_sql,
)

BOM = "\N{BYTE ORDER MARK}"
LAYOUTS = {layout.kind: layout for layout in (ACCOUNTS, MOVEMENTS)}
HEADERS = {
    kind: ";".join(map(layout.header_of, layout.required))
    for kind, layout in LAYOUTS.items()
}


def read_csv(text):
    """Parse CSV text and return its rows and whether it ends with an unclosed quote."""
    cr_placeholder = chr(0xE000)
    eof_marker = chr(0xE001)
    text = (
        text.removeprefix(BOM)
        .replace("\r", cr_placeholder)
        .replace(f"{cr_placeholder}\n", "\r\n")
    )
    rows = csv.reader(io.StringIO(f"{text}\n{eof_marker}", newline=""), delimiter=";")
    rows = [
        [field.replace(cr_placeholder, "\r") for field in row] for row in rows if row
    ]
    if rows[-1] == [eof_marker]:
        return rows[:-1], False
    rows[-1][-1] = rows[-1][-1].removesuffix(f"\n{eof_marker}")
    return rows, True


def expected_validation_result(file):
    rows, has_unclosed_quote = read_csv(file["csv_text"])

    def make_result(status, missing=None, n_records=None):
        file_metadata = {"file_id": file["file_id"], "kind": file["kind"]}
        return file_metadata | {
            "status": status,
            "missing": missing,
            "n_records": n_records,
        }

    if not rows:
        return make_result("empty")
    header = [name.strip() for name in rows[0]]
    present = {*header, *(name.upper() for name in header if "/" not in name)}
    missing = sorted(
        name.lower() for name in set(HEADERS[file["kind"]].split(";")) - present
    )
    if missing:
        return make_result("missing_columns", missing=",".join(missing))
    if has_unclosed_quote or any(len(row) > len(header) for row in rows):
        return make_result("malformed")
    return make_result("ok", n_records=len(rows) - 1)


def expected_records(files, layout):
    for file in sorted(files, key=lambda file: file["file_id"]):
        if (
            file["kind"] != layout.kind
            or expected_validation_result(file)["status"] != "ok"
        ):
            continue
        (header, *rows), _ = read_csv(file["csv_text"])
        columns = [
            layout.headers.get(name.strip(), normalize_header(name, layout))
            for name in header
        ]
        for record_no, row in enumerate(rows, start=1):
            values = {}
            for name, value in zip(columns, row):
                values.setdefault(name, value or None)
            extras = [
                f"{k}={v}" for k, v in values.items() if v and k not in layout.columns
            ]
            yield {
                "file_id": file["file_id"],
                "record_no": record_no,
                **{name: values.get(name) for name in layout.columns},
                "extras": "|".join(extras) or None,
            }


@pytest.fixture(scope="module")
def garbled_dir(tmp_path_factory):
    rng = random.Random(5)
    fragments = [*'a7 ;;;"\n\r\\', '""', '"x;\ny"', "\r\n", "NA", "\N{LINE SEPARATOR}"]
    header_suffixes = [
        "",
        ";Nota",
        "; A/B ;CUENTA;a/b",
        ';"X Y";',
        ";TIPO_DE_PERSONA_TIULAR",
    ]
    files = []
    for file_id in range(1500):
        kind = rng.choice(list(LAYOUTS))
        header = rng.choice(
            [*[HEADERS[kind]] * 6, HEADERS[kind].title(), HEADERS[kind][7:], ""]
        )
        prefix = rng.choice(["", "", BOM, "\r\n\n", f"{BOM}\n"])
        body = "".join(rng.choices(fragments, k=rng.choice([0, 3, 20])))
        text = (
            prefix
            + header
            + rng.choice(header_suffixes)
            + rng.choice(["\n", "\r\n", "\n", ""])
            + body
        )
        files.append({"file_id": file_id, "kind": kind, "csv_text": text})
    long_text = HEADERS["movements"] + '\n1;"' + 'a""\n;' * 25_000 + '"'
    files.append({"file_id": -1, "kind": "movements", "csv_text": long_text})
    return write_bank(tmp_path_factory.mktemp("garbled"), export_files=files)


@pytest.fixture(params=["small_dir", "garbled_dir"])
def delivered(spark, request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, collect_records(
        spark.read.parquet(f"{data_dir}/export_files.parquet")
    )


def test_file_validation_matches_reference(spark, delivered):
    data_dir, files = delivered
    expected = [expected_validation_result(file) for file in files]
    assert {row["status"] for row in expected} == {
        "empty",
        "missing_columns",
        "malformed",
        "ok",
    }
    assert_same_rows(preprocessing.validate_export_files(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("scan", "layout"),
    [
        (preprocessing.scan_account_files, ACCOUNTS),
        (preprocessing.scan_movement_files, MOVEMENTS),
    ],
)
def test_parsed_records_match_reference(spark, delivered, scan, layout):
    data_dir, files = delivered
    assert_same_rows(scan(spark, data_dir), list(expected_records(files, layout)))


def test_every_record_is_loaded_or_quarantined(spark, delivered, tmp_path):
    data_dir, files = delivered
    quarantined = preprocessing.quarantine_malformed_records(
        spark, data_dir, str(tmp_path)
    )
    quarantined, expected, valid_rows = (
        index_by_key(quarantined, "file_id", "record_no"),
        {},
        [],
    )
    report = index_by_key(spark.read.parquet(f"{tmp_path}/files.parquet"), "file_id")
    for file in sorted(files, key=lambda file: file["file_id"]):
        file_report, (rows, has_unclosed_quote) = report[file["file_id"]], read_csv(
            file["csv_text"]
        )
        assert file_report["status"] == expected_validation_result(file)["status"]
        for record_no, row in enumerate(
            rows[1:] if file_report["n_read"] is not None else [], 1
        ):
            if has_unclosed_quote and record_no == len(rows) - 1:
                expected[file["file_id"], record_no] = "unclosed_quote", None, row
            elif len(row) > len(rows[0]):
                expected[file["file_id"], record_no] = "too_many_fields", len(row), row
            else:
                valid_rows.append(row)
            assert (
                file_report["n_read"]
                == len(rows) - 1
                == file_report["n_loaded"] + file_report["n_quarantined"]
            )

    texts = {file["file_id"]: file["csv_text"].removeprefix(BOM) for file in files}
    assert {key for key in quarantined if key[1]} == expected.keys()
    for key, row in quarantined.items():
        assert (
            texts[key[0]]
            .split("\n", row["line_no"] - 1)[-1]
            .startswith(row["raw_text"])
        )
        if key[1]:
            assert (
                row["reason"],
                row["n_fields"],
                *read_csv(row["raw_text"])[0],
            ) == expected[key]
    loaded_df = spark.read.parquet(f"{tmp_path}/records.parquet").orderBy(
        "file_id", "position"
    )
    assert [row.fields for row in loaded_df.collect()] == valid_rows


def write_bank_from_files(files, output_dir):
    """Write the records from valid files as raw account and movement tables."""
    accounts = [
        {
            normalize_header(ACCOUNTS.header_of(name), ACCOUNTS): row[name]
            for name in ACCOUNTS.columns
        }
        for row in expected_records(files, ACCOUNTS)
    ]
    movements = expected_records(files, MOVEMENTS)
    return write_bank(output_dir, raw_accounts=accounts, raw_movements=movements)


def test_delivered_accounts_are_scored_from_their_own_records(
    spark, small_dir, tmp_path
):
    files = collect_records(spark.read.parquet(f"{small_dir}/export_files.parquet"))
    expected = run_reference_sql(
        "build_feature_table", write_bank_from_files(files, tmp_path / "bank")
    )
    scored_df = models.score_delivered_accounts(spark, small_dir, str(tmp_path))
    features_df = scored_df.drop("risk_score")
    assert_same_rows(
        features_df,
        [{name: row[name] for name in features_df.columns} for row in expected],
    )
    assert_same_rows(scored_df, RiskModel.load(f"{tmp_path}/model").score(features_df))


def test_master_from_csv_files_matches_master_from_raw_tables(
    spark, delivered, tmp_path
):
    data_dir, files = delivered
    reference_dir = write_bank_from_files(files, tmp_path / "bank")
    master_df = preprocessing.preprocess_export_files(
        spark, data_dir, str(tmp_path / "out")
    )
    assert_same_rows(master_df, run_reference_sql("master_dataset", reference_dir))

    rejected_files = index_by_key(
        spark.read.parquet(f"{tmp_path}/out/refused_files.parquet"), "file_id"
    )
    assert {
        (key, row["status"], row["csv_text"]) for key, row in rejected_files.items()
    } == {
        (file["file_id"], status, file["csv_text"])
        for file in files
        if (status := expected_validation_result(file)["status"]) != "ok"
    }


@pytest.fixture
def files_with_unknown_columns(spark):
    accounts_csv = (
        f"{HEADERS['accounts']};N_HIJOS;A.B;AGE_YEARS\n1;;;;;;;5;2;x;old\n2;;;;;;;6;3"
    )
    movements_csv = f"{HEADERS['movements']};CANAL;FILE_ID\n1;20250101;;5;+;BIZUM;web;9"
    rows = [(1, "accounts", accounts_csv), (2, "movements", movements_csv)]
    return small_table(spark, rows, "file_id bigint, kind string, csv_text string")


def test_unknown_columns_pass_through(files_with_unknown_columns, tmp_path):
    tables = preprocess_deliveries(files_with_unknown_columns, str(tmp_path))
    master_row = index_by_key(tables.master.rows, "cuenta")["1"]
    assert (
        master_row["n_hijos"],
        master_row["a.b"],
        master_row["source_age_years"],
    ) == ("2", "x", "old")
    (transaction,) = collect_records(tables.transactions.rows)
    assert (transaction["canal"], transaction["source_file_id"]) == ("web", "9")


def test_many_unknown_columns_pass_through_including_all_null(spark, tmp_path):
    columns = [*(f"x{i}" for i in range(150)), "never_filled"]
    header = ";".join(columns)
    values = ";".join(map(str, range(150)))
    rows = [
        (1, "accounts", f"{HEADERS['accounts']};{header}\n1;;;;;;;5;{values}"),
        (
            2,
            "movements",
            f"{HEADERS['movements']};{header}\n1;20250101;;5;+;BIZUM;{values};",
        ),
        (3, "movements", f'{HEADERS["movements"]};of_a_refused_file\n"1'),
    ]
    files_df = small_table(spark, rows, "file_id bigint, kind string, csv_text string")
    tables = preprocess_deliveries(files_df, str(tmp_path))
    for table in (tables.accounts, tables.transactions, tables.master):
        (row,) = collect_records(table.rows)
        assert [row[name] for name in columns] == [*map(str, range(150)), None]
        assert "of_a_refused_file" not in row


def test_rejects_too_many_unknown_columns(files_with_unknown_columns, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_UNKNOWN_COLUMNS", 2)
    with pytest.raises(ValueError, match="over 2 unknown columns"):
        deliveries.scan_with_unknown_columns(files_with_unknown_columns, ACCOUNTS)
