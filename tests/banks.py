"""Small bank datasets for tests. All accounts, people and corrupted text are synthetic."""

import itertools
import math
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgersift.schema import MOVEMENTS

DEFAULT_ACCOUNT = {
    "cuenta": "001",
    "dato_persona_titular": None,
    "tipo_de_persona_tiular": "F",
    "fecha_de_nacimiento": "19900101",
    "pais_de_nacimiento": "ES",
    "pais_de_nacionalidad_titular": "ES",
    "pais_residencia_ok": "ES",
    "provincia_ok": "LUGO",
    "tipo_de_documento": "NIE",
    "os": None,
    "device_name": None,
    "device_brand": None,
    "device_model": None,
    "saldo_31_12_2025": "100",
    "profesion": None,
    "ingresos": None,
}

_TEXT = pa.string()
_DAY = pa.date32()
_DOUBLE = pa.float64()
_TREE_NODE_TYPE = pa.struct(
    {
        "node": pa.int32(),
        "feature": _TEXT,
        "threshold": _DOUBLE,
        "null_left": pa.bool_(),
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "cover": pa.int64(),
        "leaf_value": _DOUBLE,
    }
)
SCHEMAS = {
    "raw_accounts": {"line_no": pa.int64(), **dict.fromkeys(DEFAULT_ACCOUNT, _TEXT)},
    "raw_movements": {**dict.fromkeys(MOVEMENTS.columns, _TEXT), "delivered_on": _DAY},
    "export_files": {"file_id": pa.int64(), "kind": _TEXT, "csv_text": _TEXT},
    "account_labels": {
        "case_id": pa.int64(),
        "cuenta": _TEXT,
        "is_mule": pa.bool_(),
        "decided_on": _DAY,
    },
    "screening_scores": {
        "cuenta": _TEXT,
        "screener": _TEXT,
        "scored_on": _DAY,
        "score": _DOUBLE,
    },
    "model_weights": {
        "feature": _TEXT,
        "weight": _DOUBLE,
        "center": _DOUBLE,
        "spread": _DOUBLE,
    },
    "model_trees": {
        "tree_id": pa.int64(),
        "model_name": _TEXT,
        "nodes": pa.list_(_TREE_NODE_TYPE),
    },
}


def write_rows(rows, table_name, path):
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_bank(output_dir, **tables):
    """Write every bank table as Parquet and return the directory. Omitted tables are empty."""
    Path(output_dir).mkdir(exist_ok=True)
    accounts = enumerate(tables.get("raw_accounts", []))
    tables["raw_accounts"] = [{"line_no": line_no, **row} for line_no, row in accounts]
    for table_name in SCHEMAS:
        write_rows(
            tables.get(table_name, []),
            table_name,
            Path(output_dir) / f"{table_name}.parquet",
        )
    return str(output_dir)


def account(key, **fields):
    return {**DEFAULT_ACCOUNT, "cuenta": key, **fields}


def make_posting(key, posting_date, amount, description="TRANSFERENCIA", **fields):
    """Build a valid posting. The sign of the amount sets the credit/debit indicator."""
    return {
        "cuenta": key,
        "fecoper": f"{posting_date:%Y%m%d}",
        "fecvalor": f"{posting_date:%Y%m%d}",
        "efecbruto": str(abs(amount)),
        "indcarabo": "+" if amount >= 0 else "-",
        "desmovefec": description,
        "delivered_on": posting_date,
        **fields,
    }


# Split thresholds per feature for synthetic trees, within the edge-case dataset's value ranges.
THRESHOLDS = {
    "age_years": [25.0, 35.005, 60.0],
    "balance_2025_12_31": [-1.0, 0.0, 100.0],
    "n_transactions": [0.0, 5.0, 9.5],
    "max_abs_amount": [100.0, 450.005],
    "days_since_last_tx": [0.0, 90.0, 300.0],
    "n_tx_bizum": [0.5, 1.0],
    "n_credits": [2.0, 5.0],
    "tx_window_days": [20.0, 200.0],
}


def make_random_tree(rng, depth, leaf_chance=0.15, chain=False):
    """Return a random tree's nodes, shuffled. With ``chain``, every split has a leaf child."""
    nodes, node_ids = [], itertools.count(0, 2)

    def build_subtree(levels, cover):
        node = {"node": next(node_ids), "cover": cover}
        nodes.append(node)
        if levels == 0 or cover < 2 or (len(nodes) > 1 and rng.random() < leaf_chance):
            node["leaf_value"] = round(rng.uniform(-1, 1), 6)
            return node["node"]
        feature = rng.choice(list(THRESHOLDS))
        child_cover = rng.randint(1, max(1, cover // 20 if chain else cover - 1))
        children = [
            build_subtree(0 if chain else levels - 1, child_cover),
            build_subtree(levels - 1, cover - child_cover),
        ]
        rng.shuffle(children)
        node.update(
            feature=feature,
            threshold=rng.choice(THRESHOLDS[feature]),
            null_left=rng.random() < 0.5,
            left_node=children[0],
            right_node=children[1],
        )
        return node["node"]

    build_subtree(depth, 1_000_000)
    rng.shuffle(nodes)
    return nodes


_EDGE_CASE_KEYS = [None, "", "  ", " 0003", "0004\xa0", "ñ1", "\U0001f600", "Ａ"]
_PLACES = ["ES", "ES", "es", " FR", "NA", "-", None, "ESPAÃ‘A", "Sin  Datos", "No Info"]
_BIRTH_DATES = [
    None,
    "19800230",
    "20120102",
    "20120103",
    "19151230",
    "99991231",
    "1990011",
]
_NUMBERS = [
    None,
    "",
    "1,5",
    "NaN",
    "1e999",
    "1d",
    " 12 ",
    "+.5",
    "1e3",
    "-0",
    "0",
    "1.005",
    "-20",
]
_DESCRIPTIONS = [
    *(
        "Bizum  recibido",
        "BIZUM",
        "transferencia",
        "ABONO INTERESES",
        "NOMINA",
        "NÓMINA",
    ),
    *(
        "APERTURA",
        "SUSCRIPCIÃ“N FONDOS",
        "EMBARGO",
        "VENTANILLA",
        "RECARGO",
        "DEPÃ“SITO a a",
    ),
    *("Ã± ñ", 'pago "x"; y\\', "línea\r\nnueva", " ", "", None, "NA", "#1"),
]


def _make_complete_device(device_id):
    return {
        "os": "iOS",
        "device_name": f"D{device_id}",
        "device_brand": "B",
        "device_model": "M",
    }


def _make_edge_case_account(rng, key):
    def pick(*values):
        return rng.choice(values)

    return account(
        key,
        dato_persona_titular=pick(
            None, " ", *(f"H{rng.randrange(150)}" for _ in range(5))
        ),
        tipo_de_persona_tiular=pick("F", "F ", "J", "", None),
        fecha_de_nacimiento=pick(
            pick(*_BIRTH_DATES), *[f"{rng.randint(1940, 2007)}0615"] * 4
        ),
        pais_de_nacimiento=pick(*_PLACES),
        pais_de_nacionalidad_titular=pick(*_PLACES),
        pais_residencia_ok=pick(*_PLACES),
        provincia_ok=pick("LUGO", "SORIA", "Ávila", "?", None),
        tipo_de_documento=pick("NF-DNI", " NF-DNI", "NIF-DNI", "NIE", "n/a", "", None),
        saldo_31_12_2025=pick(pick(*_NUMBERS), f"{rng.uniform(-50, 500):.2f}"),
        profesion=pick(
            "DIRECCIÓN", "DIRECCIÃ“N", " dirección", "O'HARA", "a\r\nb", "none", None
        ),
        ingresos=pick(*_NUMBERS, "20000", "31000"),
        **pick(
            {},
            {"os": "Android", "device_name": "n/a"},
            *[_make_complete_device(rng.randrange(60))] * 3,
        ),
    )


def _make_edge_case_posting(rng, key, start_date):
    posting_date = min(
        start_date + timedelta(int(rng.expovariate(1 / rng.choice([3, 90])))),
        date(2026, 1, 9),
    )
    amount = rng.choice(
        [100, 100, 90, 89.99, 100.01, 0.01, round(rng.uniform(1, 600), 2)]
    )
    row = make_posting(
        key, posting_date, amount * rng.choice([1, -1]), rng.choice(_DESCRIPTIONS)
    )
    row.update(
        fecvalor=f"{posting_date + timedelta(rng.choice([0, 0, 0, 1, 3, -1])):%Y%m%d}",
        tipoper=rng.choice(["TR", "TR ", "BZ", "", None, f"X{posting_date.month}"]),
        observac=rng.choice([None, None, "50 â‚¬", "a b", "x" * 5000]),
        tipprod="CC",
        delivered_on=posting_date + timedelta(rng.choice([1, 1, 1, 14, 15, 70, -40])),
    )
    dirty_values = {
        "efecbruto": _NUMBERS,
        "fecoper": [None, "20250230", "2025-01-01", "19990101", "20620101"],
        "fecvalor": [None, "bad"],
        "indcarabo": [None, "?", " + ", "−"],
    }
    row.update(
        {
            column: rng.choice(values)
            for column, values in dirty_values.items()
            if rng.random() < 0.03
        }
    )
    return row


def make_edge_case_bank(seed=7):
    """Generate tables with nulls, blanks, duplicates and ties.

    The data is skewed: one account has a third of all postings.
    """
    rng = random.Random(seed)
    keys = [f"{number:04}" for number in range(160)] + _EDGE_CASE_KEYS
    accounts = [
        _make_edge_case_account(rng, key) for key in keys + rng.choices(keys, k=30)
    ]
    accounts += [dict(row) for row in rng.choices(accounts, k=12)]
    for row, line_no in zip(accounts, rng.sample(range(10_000), len(accounts))):
        row["line_no"] = line_no

    start_dates = {
        key: date(2024, 3, 1) + timedelta(rng.randrange(670))
        for key in [*keys[10:], "9999"]
    }
    postings = [
        _make_edge_case_posting(rng, *pair)
        for pair in rng.choices(list(start_dates.items()), k=1600)
    ]
    postings += [
        _make_edge_case_posting(rng, "0000", date(2024, 12, 20)) for _ in range(800)
    ]
    postings += rng.choices(postings, k=40)
    rng.shuffle(postings)

    labels = [
        {
            "case_id": case_id,
            "cuenta": rng.choice([*keys, "9999"]),
            "is_mule": rng.choice([True, False, False, False, False, None]),
            "decided_on": rng.choice(
                [None, *[date(2024, 1, 1) + timedelta(rng.randrange(700))] * 5]
            ),
        }
        for case_id in range(300)
    ]
    scorers = {
        "coarse": lambda: rng.choice(
            [0.0, -0.0, 0.25, 0.5, 1.0, None, -1.0, math.nan, 1.5]
        ),
        "fine": rng.random,
        "flat": lambda: 0.5,
        "broken": lambda: None,
    }
    scores = [
        {
            "cuenta": key,
            "screener": screener,
            "scored_on": date(2025, month, 1),
            "score": score_fn(),
        }
        for screener, score_fn in scorers.items()
        for month in (3, 6, 9)
        for key in rng.sample(
            [key for key in keys if key is not None], 3 if month == 6 else 150
        )
    ]
    weights = [("intercept", -1.0, 0.0, 1.0), ("age_years", -0.5, 40.0, 15.0)]
    weights += [
        ("gross_volume", -3.0, 900.0, 100.0),
        ("days_since_last_tx", 0.25, 50.0, 100.0),
    ]
    tree_specs = [
        ("single_tree", 5),
        ("boosted", 0),
        ("boosted", 2),
        ("boosted", 4),
        ("boosted", 7),
    ]
    return {
        "raw_accounts": accounts,
        "raw_movements": postings,
        "account_labels": labels + rng.choices(labels, k=10),
        "screening_scores": scores + rng.choices(scores, k=50),
        "model_weights": [dict(zip(SCHEMAS["model_weights"], row)) for row in weights],
        "model_trees": [
            {
                "tree_id": tree_id,
                "model_name": name,
                "nodes": make_random_tree(rng, depth),
            }
            for tree_id, (name, depth) in enumerate(tree_specs)
        ],
    }
