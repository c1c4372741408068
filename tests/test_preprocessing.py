"""Tests for the preprocessing job, using synthetic dirty exports and hand-computed results."""

from datetime import date

import pytest

from ledgersift.plans import preprocessing
from ledgersift.preprocessing.jobs import preprocess_exports
from ledgersift.preprocessing.quality import validate_raw_values
from ledgersift.preprocessing.transactions import with_category
from ledgersift.schema import MASTER_COLUMNS
from ledgersift.sources.exports import (
    ACCOUNTS_EXPORT,
    MOVEMENTS_EXPORT,
    MissingColumnError,
)
from ledgersift.sources.tables import small_table, write_table
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_records,
    settings,
    run_reference_sql,
)

ACCOUNT_HEADER = (
    "CUENTA;DATO_PERSONA_TITULAR;TIPO_DE_PERSONA_TIULAR;FECHA_DE_NACIMIENTO;PAIS_DE_NACIMIENTO;"
    "PAIS_DE_NACIONALIDAD_TITULAR;PAIS_RESIDENCIA_OK;PROVINCIA_OK;TIPO_DE_DOCUMENTO;OS;"
    "DEVICE_NAME;DEVICE_BRAND;DEVICE_MODEL;SALDO_31/12/2025"
)
ACCOUNT_FILE = f"""{ACCOUNT_HEADER}
001;P  1;F;19900101;ES;ES;ES;MADRID;NF-DNI;Android;Phone;BrandA;M1;100.50
001;P 1;F;19900101;ES;ES;ES;MADRID;NIF-DNI;Android;Phone;BrandA;M1;100.5
 001;P 9;F;19800101;ES;ES;ES;SORIA;NIE;iOS;Tab;BrandB;M2;999
002;P 2;F;20120102;NA;ESPAÃ‘A;ES;-;n/a;No  Info;?;none;;1,5
003;P 3;F;20120103;FR;FR;ES;LUGO;NIE;iOS;Tab;BrandB;M2;-20
004;P 4;F;19800230;ES;ES;ES;LUGO;NIE;iOS;Tab;BrandB;M2;0
;P 5;F;19151230;ES;ES;ES;LUGO;NIE;iOS;Tab;BrandB;M2;1e3
"""
MOVEMENT_HEADER = (
    "CUENTA;FECOPER;FECVALOR;EFECBRUTO;INDCARABO;DESMOVEFEC;TIPOPER;OBSERVAC;TIPPROD"
)
MOVEMENT_FILE = f"""{MOVEMENT_HEADER}
001;20251201;20251201;100;+;Bizum  recibido;T;;CC
001;20251202;20251202;40;-;COMISION TRANSFERENCIA;T;;CC
001;20251210;bad;-25;+;SUSCRIPCIÃ“N FONDOS;T;;CC
001;20251221;20251221;15;?;NÓMINA;T;;CC
002;20251231;20251231;0;+;;T;;CC
002;20260102;20260102;-10;-;INGRESO VENTANILLA;T;;CC
003;20250230;20250228;5;+;EMBARGO;T;;CC
003;20250301;20250301;1.234,56;+;APERTURA;T;;CC
999;bad;20250301;5;+;BIZUM;T;;CC
;20250301;20250301;7;+;CARGO;T;;CC
"""
EXPECTED_MASTER = {
    "cuenta": ["001", "002", "003", "004", None],
    "dato_persona_titular": ["P 1", "P 2", "P 3", "P 4", "P 5"],
    "pais_de_nacimiento": ["ES", None, "FR", "ES", "ES"],
    "pais_de_nacionalidad_titular": ["ES", "ESPAÃ‘A", "FR", "ES", "ES"],
    "provincia_ok": ["MADRID", None, "LUGO", "LUGO", "LUGO"],
    "tipo_de_documento": ["NIF-DNI", "n/a", "NIE", "NIE", "NIE"],
    "os": ["Android", None, "iOS", "iOS", "iOS"],
    "profesion": [None] * 5,
    "balance_2025_12_31": [100.5, None, -20.0, 0.0, 1000.0],
    "age_years": [36.0, 14.0, None, None, 110.0],
    "n_transactions": [4, 2, 0, 0, 0],
    "n_credits": [2, 1, 0, 0, 0],
    "n_debits": [1, 1, 0, 0, 0],
    "total_credit": [125.0, 0.0, 0.0, 0.0, 0.0],
    "total_debit": [-40.0, -10.0, 0.0, 0.0, 0.0],
    "gross_volume": [180.0, 10.0, 0.0, 0.0, 0.0],
    "mean_abs_amount": [45.0, 5.0, None, None, None],
    "max_abs_amount": [100.0, 10.0, None, None, None],
    "first_tx_date": [date(2025, 12, 1), date(2025, 12, 31), None, None, None],
    "n_unique_descriptions": [4, 1, 0, 0, 0],
    "net_flow": [85.0, -10.0, 0.0, 0.0, 0.0],
    "tx_window_days": [20, 2, None, None, None],
    "days_since_last_tx": [10, -2, None, None, None],
    "n_tx_bizum": [1, 0, 0, 0, 0],
    "n_tx_transfer": [1, 0, 0, 0, 0],
    "n_tx_investment": [1, 0, 0, 0, 0],
    "n_tx_card": [0, 1, 0, 0, 0],
    "n_tx_fee": [0] * 5,
    "n_tx_other": [1, 1, 0, 0, 0],
}


@pytest.fixture
def run(spark, tmp_path):
    def preprocess(accounts=ACCOUNT_FILE, movements=MOVEMENT_FILE, **options):
        (tmp_path / ACCOUNTS_EXPORT).write_bytes(accounts.encode())
        (tmp_path / MOVEMENTS_EXPORT).write_bytes(movements.encode())
        return preprocess_exports(
            spark, str(tmp_path), str(tmp_path / "out"), **options
        )

    return preprocess


@pytest.mark.parametrize(
    ("table_format", "suffix"), [("auto", "parquet"), ("csv", "csv")]
)
def test_preprocessing_produces_expected_tables(run, table_format, suffix):
    tables = run(table_format=table_format)
    master = index_by_key(tables.master.rows, "cuenta")
    for column, expected in EXPECTED_MASTER.items():
        assert [
            master[key][column] for key in EXPECTED_MASTER["cuenta"]
        ] == expected, column
    assert tuple(tables.master.rows.columns) == MASTER_COLUMNS
    assert tables.master.path.endswith(f"/master.{suffix}")
    assert (tables.accounts.n_written, tables.accounts.n_dropped) == (
        5,
        {"repeated": 2},
    )
    assert tables.transactions.n_written == tables.transactions.rows.count() == 7
    assert tables.transactions.n_dropped == {"orphan": 1, "incomplete": 2}


def test_rerun_overwrites_all_output(run):
    run()
    tables = run(movements=MOVEMENT_HEADER)
    assert tables.transactions.rows.isEmpty() and tables.transactions.n_written == 0
    assert [row["n_transactions"] for row in collect_records(tables.master.rows)] == [
        0
    ] * 5


def test_headers_and_quoting(run):
    header = ACCOUNT_HEADER.replace(";OS;", ";a.b;")
    accounts = f"\N{BYTE ORDER MARK} N_HIJOS ; {header} \r\n\r\n;007;;;;NA;;;;;x\r\n"
    movements = (
        "desmovefec; Cuenta ;FECOPER;FECVALOR;EFECBRUTO;INDCARABO\n"
        '"a;""b""\nc\\";007;20250101;;5;+\n#;007;20250101;;5\n#;007;20250101;;5\n'
    )
    tables = run(accounts, movements)
    (row,) = collect_records(tables.master.rows)
    assert (row["cuenta"], row["n_hijos"], row["a.b"], row["os"]) == (
        "007",
        None,
        "x",
        None,
    )
    descriptions = sorted(
        row["desmovefec"] for row in collect_records(tables.transactions.rows)
    )
    assert descriptions == ["#", "#", 'a;"b" c\\']


def test_deduplication_keeps_first_record_across_file_splits(spark, run):
    lines = [f"{i % 50};{i}" for i in range(3000)]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        tables = run("\n".join([ACCOUNT_HEADER, *lines]), multi_line=False)
    rows = collect_records(tables.accounts.rows)
    assert len(rows) == 50 and all(
        row["cuenta"] == row["dato_persona_titular"] for row in rows
    )


def test_missing_required_column_is_reported_before_writing(run, tmp_path):
    with pytest.raises(MissingColumnError, match="SALDO_31/12/2025"):
        run(accounts=ACCOUNT_FILE.replace("SALDO", "TOTAL"))
    with pytest.raises(MissingColumnError, match="fecvalor"):
        run(movements=MOVEMENT_FILE.replace("FECVALOR", "OTRA"))
    assert not (tmp_path / "out").exists()


def test_validation_reports_missing_column(spark, awkward_dir):
    accounts = spark.read.parquet(f"{awkward_dir}/raw_accounts.parquet")
    movements = spark.read.parquet(f"{awkward_dir}/raw_movements.parquet")
    with pytest.raises(MissingColumnError, match="saldo_31_12_2025"):
        validate_raw_values(accounts.drop("saldo_31_12_2025"), movements)


def test_rejects_unsupported_table_format(run):
    with pytest.raises(ValueError, match="xlsx"):
        run(table_format="xlsx")


def test_csv_output_matches_cleaned_transactions(spark, small_dir, awkward_dir):
    for data_dir in (small_dir, awkward_dir):
        output_df = preprocessing.preprocess_run_csv(spark, data_dir)
        assert_same_rows(
            output_df, run_reference_sql("transactions_from_csv", data_dir)
        )


def test_csv_round_trip_preserves_special_characters_and_precision(spark, tmp_path):
    texts = [
        "007",
        " pad ",
        "a,b",
        '""',
        'a\\"',
        "x\ny",
        "x\r\ny",
        "NA",
        *'"\\\r#\x00😀',
    ]
    rows = [(text, 1 / (n + 3) * 10.0 ** (3 * n - 20)) for n, text in enumerate(texts)]
    df = small_table(spark, rows, "text string, amount double").coalesce(1)
    assert sorted(
        map(tuple, write_table(df, str(tmp_path), "csv").collect())
    ) == sorted(rows)


def test_account_filter_can_be_disabled(spark, awkward_dir):
    for known_only in (True, False):
        transactions = preprocessing.clean_transactions(spark, awkward_dir, known_only)
        assert transactions.filter("cuenta = '9999'").isEmpty() == known_only


def test_supports_custom_category_rules(spark):
    df = small_table(spark, [("Cajero 24h",), ("BIZUM",), (None,)], "desmovefec string")
    categorized_df = with_category(df, {"cash": ["cajero"]})
    assert [row.tx_category for row in categorized_df.collect()] == [
        "cash",
        "other",
        "other",
    ]
