"""No query fails or returns NaN on extreme but parseable values. All values are synthetic."""

import math
import random
from datetime import date

import pytest

from ledgersift.plans.catalog import named_queries
from tests.banks import account, make_edge_case_bank, make_posting, write_bank
from tests.support import run_selected_queries

QUERIES = named_queries()

KEYS = ["😀", "\uffff", "a'b`c\\", "${env:HOME}", "x" * 5000, "\x00"]
NUMBERS = ["1e19", "9.3e16", "1e40", "1e-300", "0.004", "-1e25"]
DAYS = [date(1677, 9, 22), date(1970, 1, 1), date(2025, 6, 1), date(2262, 4, 11)]


@pytest.fixture(scope="module")
def on_extreme_values(spark, request, tmp_path_factory):
    rng = random.Random(5)
    tables = make_edge_case_bank(seed=11)
    for line_no, (key, number) in enumerate(zip(KEYS, NUMBERS), start=2**63 - 10):
        text_fields = dict.fromkeys(
            ["dato_persona_titular", "provincia_ok", "os", "profesion"], key
        )
        tables["raw_accounts"].append(
            account(
                key,
                line_no=line_no,
                saldo_31_12_2025=number,
                ingresos=number,
                **text_fields
            )
        )
        review = {"cuenta": key, "is_mule": rng.random() < 0.5, "decided_on": date.min}
        tables["account_labels"].append({"case_id": line_no, **review})
        for _ in range(30):
            row = make_posting(
                key, rng.choice(DAYS), rng.choice([1, -1]), rng.choice(KEYS)
            )
            row.update(
                efecbruto=rng.choice(NUMBERS),
                delivered_on=rng.choice([date.min, date.max]),
            )
            tables["raw_movements"].append(row)
    data_dir = write_bank(tmp_path_factory.mktemp("extreme"), **tables)
    return run_selected_queries(spark, request, QUERIES, data_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_extreme_values(on_extreme_values, name):
    cells = [cell for row in on_extreme_values[name].result() for cell in row.items()]
    non_finite = {
        (column, x) for column, x in cells if type(x) is float and not math.isfinite(x)
    }
    # A very large inflow divided by a near-zero income overflows a double.
    assert non_finite <= {("income_ratio", math.inf)}
