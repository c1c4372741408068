"""Read and conform the bank's raw exports: semicolon-delimited CSV or tables of string columns."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgersift.functions.expressions import quoted
from ledgersift.schema import ACCOUNTS, Layout
from ledgersift.sources.fields import split_fields
from ledgersift.sources.records import (
    POSITION,
    MalformedExportError,
    read_records,
    steady_splits,
)
from ledgersift.sources.scratch import new_scratch_path
from ledgersift.sources.tables import read_first_bytes, small_table, write_table

# File names of the two exports.
ACCOUNTS_EXPORT = "mulas.csv"
MOVEMENTS_EXPORT = "movimientos.csv"

SEPARATOR = ";"

# Modes for handling records with more fields than the header.
OVERLONG_MODES = ("refuse", "quarantine")
# An export is rejected if its header does not end within this many bytes.
MAX_HEADER_BYTES = 256 * 1024

_HEADER_FIELD_PATTERN = r'(?:"(?:[^"]|"")*+"|(?!"))[^;\r\n]*+'
_HEADER_PATTERN = re.compile(
    rf"({_HEADER_FIELD_PATTERN}(?:;{_HEADER_FIELD_PATTERN})*+)(\r*\n|\r|\Z)"
)


class MissingColumnError(ValueError):
    """Raised when an input is missing a required column."""


@dataclass(frozen=True)
class Export:
    """A parsed export, with valid ``rows`` and the raw ``record`` text of ``overlong`` rows."""

    rows: DataFrame
    overlong: DataFrame
    n_overlong: int


def read_export(
    spark: SparkSession,
    path: str,
    multi_line: bool = True,
    with_position: bool = False,
    overlong: str = "refuse",
) -> Export:
    """Parse a CSV file, or a directory of part files with the same header, into string columns.

    Files of any size are parsed once, in parallel and with the same rules, into a table in the
    shared scratch directory. Records end with LF or CRLF, or with CR if the header does. Only
    empty fields are read as null, and short records are padded with nulls. An unclosed quote
    raises an error, as does a record with too many fields unless ``overlong`` is ``quarantine``.

    ``with_position`` adds a ``POSITION`` column that sorts in file order. If no field can contain
    a line break, ``multi_line=False`` skips the first pass of ``read_records``.
    """
    if overlong not in OVERLONG_MODES:
        raise ValueError(
            f"unknown mode {overlong!r}; choose one of {', '.join(OVERLONG_MODES)}"
        )
    first_record, line_ending = _read_header(spark, path)
    if first_record is None:
        raise MalformedExportError(f"{path} has no header, or one that never ends")
    header = small_table(spark, [(first_record,)], "record string")
    header = header.select(split_fields(header.record)).first()[0]
    fields = F.col("fields")
    position_cols = [POSITION] if with_position else []
    kind = (
        F.when(F.col("is_unclosed"), "unclosed")
        .when(
            F.col("is_header"),
            F.when(fields == F.lit(header), "header").otherwise("other"),
        )
        .when(F.size(fields) > len(header), "overlong")
    )
    columns = [f"field_{i}" for i in range(len(header))]
    field_exprs = [
        f"nullif(get(fields, {i}), '') AS {name}" for i, name in enumerate(columns)
    ]
    with steady_splits(spark):
        parsed = (
            read_records(spark, path, line_ending, multi_line, with_position)
            .filter("record != ''")
            .withColumn("fields", split_fields(F.col("record")))
            .withColumn("kind", kind)
            .selectExpr(
                *field_exprs,
                *position_cols,
                "kind",
                "IF(kind IS NULL, NULL, record) AS record",
            )
        )
        observation = Observation()
        parsed = write_table(
            parsed.observe(observation, *_parse_error_measures()),
            new_scratch_path(spark, "export"),
        )

    metrics = observation.get
    if metrics["unclosed"]:
        raise MalformedExportError(f"a quote in {path} is never closed")
    if metrics["other"]:
        raise MalformedExportError(f"the parts of {path} have different headers")
    n_overlong = metrics["overlong"]
    if n_overlong and overlong == "refuse":
        raise MalformedExportError(
            f"{n_overlong} records of {path} have more fields than its header;"
            f" one begins {metrics['sample']!r}"
        )
    valid_rows = parsed.filter("kind IS NULL").select(*columns, *position_cols)
    names = resolve_name_collisions(header, taken=["", POSITION])
    quarantined = parsed.filter("kind = 'overlong'").select("record")
    return Export(valid_rows.toDF(*names, *position_cols), quarantined, n_overlong)


def _parse_error_measures() -> list[Column]:
    """Build aggregates that count each kind of parse error and sample one overlong record."""
    kinds = ("unclosed", "other", "overlong")
    return [
        *(F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in kinds),
        F.expr("min(IF(kind = 'overlong', left(record, 40), NULL)) AS sample"),
    ]


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Return CR if the export's header ends with a bare CR, otherwise LF."""
    return _read_header(spark, path)[1]


def _read_header(spark: SparkSession, path: str) -> tuple[str | None, str]:
    """Return the first non-blank file's header (``None`` if not found) and its line ending."""
    for file in sorted(spark.read.text(path).inputFiles()):
        first_bytes = read_first_bytes(spark, file, MAX_HEADER_BYTES)
        if text := first_bytes.decode("utf-8-sig", "replace").lstrip("\r\n"):
            match = _HEADER_PATTERN.match(text)
            if match and (match[2] or len(first_bytes) < MAX_HEADER_BYTES):
                return match[1], match[2][-1:] or "\n"
            break
    return None, "\n"


def normalize_header(header: str, layout: Layout) -> str:
    """Trim and lowercase a header name. For accounts, also replace slashes with underscores."""
    name = header.strip().lower()
    return name.replace("/", "_") if layout is ACCOUNTS else name


def conform_to_layout(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Rename and reorder a raw export's columns to match the layout.

    Missing optional columns are filled with nulls, and unknown columns follow the known ones. An
    unknown column that collides with an earlier or derived column is prefixed with ``source_``.
    """
    renames = {
        normalize_header(header, layout): name
        for header, name in layout.headers.items()
    }
    normalized = [normalize_header(header, layout) for header in raw_df.columns]
    names = resolve_name_collisions(
        (renames.get(name, name) for name in normalized), taken=layout.derived
    )

    missing = [layout.header_of(name) for name in layout.required if name not in names]
    if missing:
        details = ", ".join(
            f"{normalize_header(header, layout)} ({header})" for header in missing
        )
        raise MissingColumnError(
            f"the {layout.kind} export lacks required columns: {details}"
        )

    known_cols = [
        name if name in names else f"string(NULL) AS {name}" for name in layout.columns
    ]
    unknown_cols = [quoted(name) for name in names if name not in layout.columns]
    return raw_df.toDF(*names).selectExpr(*known_cols, *unknown_cols)


def resolve_name_collisions(names: Iterable[str], taken: Iterable[str]) -> list[str]:
    """Prefix each name with ``source_`` until it differs from ``taken`` and all earlier names."""
    used, unique_names = set(taken), []
    for name in names:
        while name in used:
            name = f"source_{name}"
        used.add(name)
        unique_names.append(name)
    return unique_names
