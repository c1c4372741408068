"""Check column expressions against plain Python equivalents. The corrupted text is synthetic."""

import math
import random
import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgersift.functions.dates import month_ends, month_start, week_start
from ledgersift.functions.expressions import sql_list
from ledgersift.functions.numeric import sigmoid, stable, to_cents
from ledgersift.functions.parsing import parse_compact_date, parse_number
from ledgersift.functions.tails import chi_squared_tail, kolmogorov_tail
from ledgersift.functions.text import null_if_placeholder, strip, tidy, tidy_and_repair
from ledgersift.sources.tables import small_table
from tests.support import settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def apply(spark, request):
    def evaluate(function, values, value_type="string"):
        df = small_table(
            spark, enumerate(values), f"id int, x {value_type}"
        ).repartition(2)
        return [y for _, y in df.select("id", function("x")).sort("id").collect()]

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def on_column(function, *args):
    return lambda name: function(F.col(name), *args)


def make_random_texts():
    rng = random.Random(1)
    whitespace = [chr(code) for code in range(0x3100) if chr(code).isspace()]
    fragments = [
        "a",
        "Z",
        " ",
        "ñ",
        "Ã±",
        "Ã“",
        "â‚¬",
        "ÃƒÂ±",
        "Ã",
        "\x81",
        "\x00",
        "日",
        "ðŸ˜€",
    ]
    fragments += ["\N{ZERO WIDTH SPACE}", "Ã\xa0", "À€", "í¿¿", "ï»¿", "Â…", "€", "º"]
    texts = [
        "".join(rng.choices(fragments * 6 + whitespace, k=rng.randrange(6)))
        for _ in range(3000)
    ]
    return (
        texts
        + [f"{space}a{space}{space}b{space}" for space in whitespace]
        + ["Ã± " * 20_000]
    )


def test_whitespace_normalisation_and_stripping_match_python(apply):
    texts = make_random_texts()
    assert apply(tidy, [*texts, None]) == [" ".join(text.split()) for text in texts] + [
        None
    ]
    assert apply(strip, texts) == [text.strip() for text in texts]


def test_mojibake_repair_matches_python_codecs(apply):
    def expected(text):
        raw = text.encode("cp1252", "ignore")
        decoded = raw.decode("utf-8", "ignore")
        return decoded if len(raw) == len(text) and decoded.encode() == raw else text

    texts = make_random_texts()
    assert apply(tidy_and_repair, texts) == [
        expected(" ".join(text.split())) for text in texts
    ]


def test_placeholders_are_nulled_only_on_full_match(apply):
    values = [
        "No Info",
        "N/A",
        "NA",
        "-",
        "?",
        "",
        "SIN DATOS",
        "Unknown",
        " na",
        "nano",
    ]
    result = apply(lambda text: null_if_placeholder(text, ["Sin Datos"]), values)
    assert result == [None] * 7 + ["Unknown", " na", "nano"]


def test_parse_compact_date(apply):
    valid = ["20240229", "16770922", "22620411", "20000229"]
    invalid = [
        "20250230",
        "19000229",
        "00000000",
        "99991231",
        "16770921",
        "22620412",
        "20251301",
    ]
    invalid += [
        "2025-01-01",
        "2025111",
        " 2025011",
        "20250101 ",
        "+2025011",
        "2025.101",
    ]
    invalid += ["20250100", "２０２５０１０１", "2025011\n", "", None]
    expected = [date.fromisoformat(text) for text in valid] + [None] * len(invalid)
    assert apply(parse_compact_date, valid + invalid) == expected
    assert apply(parse_compact_date, [20240229], "int") == [date(2024, 2, 29)]


def test_parse_compact_date_over_full_leap_and_non_leap_years(apply):
    texts = [
        f"{year}{month_day:04}" for year in (2024, 2025) for month_day in range(1400)
    ]
    days = (date(2024, 1, 1) + timedelta(days=n) for n in range(731))
    valid_dates = {f"{day:%Y%m%d}": day for day in days}
    assert apply(parse_compact_date, texts) == [valid_dates.get(text) for text in texts]


def test_sql_literals_round_trip(spark):
    values = [
        "",
        "it's",
        "a\\",
        "${env:HOME}",
        "x\ny",
        "ñ 😀",
        0.1 + 0.2,
        -7,
        True,
        date.max,
        None,
    ]
    assert list(spark.sql(f"SELECT {sql_list(values)}").first()) == values


def test_parse_number(apply):
    rng = random.Random(2)
    alphabet = "0019..eE+- \t\x0b\x1cdf,_"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(4000)]
    texts += ["NaN", "inf", "Infinity", "0x1p3", "1e999", "１２", "\xa012", "1" * 400]

    def expected(text):
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII):
            return float(text) if math.isfinite(float(text)) else None
        return None

    assert apply(parse_number, texts) == [expected(text) for text in texts]


def test_to_cents_rounds_half_away_from_zero(apply):
    amounts = [number / 1000 for number in range(-3000, 3000)] + [1e15, 123456789.125]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP) for amount in amounts
    ]
    assert apply(to_cents, amounts, "double") == expected


def test_stable_removes_floating_point_noise(apply):
    assert apply(stable, [0.1 + 0.2, 3.0, 1e300, None], "double") == [
        0.3,
        3.0,
        1e300,
        None,
    ]


def test_stable_matches_decimal_rounding(apply):
    rng = random.Random(3)
    values = [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-8, 14) for _ in range(5000)]
    expected = [
        float(Decimal(repr(x)).quantize(Decimal("1e-6"), ROUND_HALF_UP)) for x in values
    ]
    assert apply(stable, values, "double") == expected


def test_sigmoid_saturates_on_extreme_margins(apply):
    assert apply(on_column(sigmoid), [-1e6, 0.0, 1e6], "double") == [0.0, 0.5, 1.0]


def test_week_and_month_boundaries(apply):
    days = [date(2025, 1, 5), date(2025, 1, 6), date(1677, 9, 22)]
    assert apply(week_start, days, "date") == [
        date(2024, 12, 30),
        days[1],
        date(1677, 9, 20),
    ]
    assert month_start(date(2025, 1, 31), -3) == date(2024, 10, 1)
    assert month_ends(2024)[1::10] == [date(2024, 2, 29), date(2024, 12, 31)]


def test_kolmogorov_tail(apply):
    def expected(x):
        return 2 * sum(
            (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 999)
        )

    points = [0.05, 0.3, 0.8, 0.999, 1.0, 1.3581, 3.0, 10.0]
    p_values = apply(on_column(kolmogorov_tail), points, "double")
    assert p_values == pytest.approx([expected(x) for x in points], rel=1e-12, abs=0)
    assert apply(on_column(kolmogorov_tail), [0.0, None], "double") == [1.0, None]


@pytest.mark.parametrize("dof", [1, 2, 9, 40, 2001])
def test_chi_squared_tail_matches_finite_series(apply, dof):
    def expected(statistic):
        x, first_power = statistic / 2, dof % 2 / 2
        powers = (first_power + k for k in range(dof // 2))
        terms = (math.exp(a * math.log(x) - x - math.lgamma(a + 1)) for a in powers)
        return math.fsum(terms) + (math.erfc(math.sqrt(x)) if first_power else 0.0)

    points = [
        1e-9,
        dof * 0.5,
        float(dof),
        dof + 1.99,
        dof + 2.0,
        dof * 1.2 + 3,
        dof + 500.0,
    ]
    p_values = apply(on_column(chi_squared_tail, F.lit(dof)), points, "double")
    assert p_values == pytest.approx(
        [expected(point) for point in points], rel=1e-10, abs=0
    )
