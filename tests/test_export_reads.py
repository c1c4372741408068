"""Check how many scans parsing an export takes. All exports and malformed records are synthetic."""

import pytest

from ledgersift.sources.exports import read_export
from ledgersift.sources.records import POSITION, MalformedExportError, read_records
from tests.support import settings, stages_of

TEXT = "ID;A;B\n" + '1;"x\ny";z\n;;\n\n1;""\n' * 200
ROWS = [("1", "x\ny", "z"), (None, None, None), ("1", None, None)] * 200
N_LINES = TEXT.count("\n")
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "1000"}


def test_single_split_part_files_are_scanned_once(spark, tmp_path):
    for part_index, text in enumerate([TEXT, "", TEXT]):
        (tmp_path / f"part-{part_index}.csv").write_text(text)
    with stages_of(spark) as stages:
        export = read_export(spark, str(tmp_path), with_position=True)
    assert export.rows.orderBy(POSITION).drop(POSITION).collect() == 2 * ROWS
    assert [stage.inputRecords() for stage in stages] == [2 * N_LINES]


def test_detects_malformed_records_in_parsing_stage(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{TEXT}9;a;b;c\n8;a;b;c\n")
    with stages_of(spark) as stages:
        with pytest.raises(
            MalformedExportError, match="2 records .* one begins '8;a;b;c'"
        ):
            read_export(spark, str(tmp_path))
    assert len(stages) == 1


def test_read_fails_if_file_is_split_unexpectedly(spark, tmp_path):
    (tmp_path / "export.csv").write_text(TEXT)
    records_df = read_records(spark, str(tmp_path), "\n")
    with settings(spark, SMALL_SPLITS_CONF), pytest.raises(
        Exception, match="split differently"
    ):
        records_df.collect()
