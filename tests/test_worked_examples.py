"""Test reports and features on small synthetic datasets against hand-computed expected values."""

import math
from datetime import date

import pytest

from ledgersift.drift.labels import label_drift
from ledgersift.evaluation import metrics, reliability, review
from ledgersift.features import behaviour, static, temporal
from ledgersift.plans.ledger import Ledger
from ledgersift.profiling.classes import weight_of_evidence
from ledgersift.schema import AS_OF
from ledgersift.sources.tables import small_table
from tests.banks import account, make_posting, write_bank

# Three positives and three negatives; b and c tie exactly at the default threshold.
CASES = [
    ("a", 1.0, 1),
    ("b", 0.5, 0),
    ("c", 0.5, 1),
    ("d", 0.3, 0),
    ("e", 0.2, 1),
    ("f", 0.0, 0),
]
# The DeLong placement values are 1, 5/6 and 1/3 for positives, and 1/2, 2/3 and 1 for negatives.
AUC_STANDARD_ERROR = math.sqrt((13 / 108 + 7 / 108) / 3)

METRIC_EXAMPLES = {
    "confusion_matrix": (metrics.confusion_matrix, [(2, 1, 1, 2, 2 / 3, 2 / 3, 2 / 3)]),
    "precision_recall_curve": (
        metrics.curves,
        [
            (0.0, 3, 3, 1 / 2, 1, 1),
            (0.2, 3, 2, 3 / 5, 1, 2 / 3),
            (0.3, 2, 2, 1 / 2, 2 / 3, 2 / 3),
            (0.5, 2, 1, 2 / 3, 2 / 3, 1 / 3),
            (1.0, 1, 0, 1, 1 / 3, 0),
        ],
    ),
    "lift_table": (
        lambda cases_df, group_cols: metrics.lift_table(cases_df, group_cols, n_bins=4),
        [
            (1, 2, 1, 0.5, 1.0, 1, 1 / 3),
            (2, 2, 1, 0.3, 0.5, 1, 2 / 3),
            (3, 1, 1, 0.2, 0.2, 2, 1),
            (4, 1, 0, 0.0, 0.0, 0, 1),
        ],
    ),
    "capacity_threshold": (
        lambda cases_df, group_cols: review.capacity_thresholds(
            cases_df, group_cols, [0, 2, 3]
        ),
        [
            (0, None, 0, 0, None, 0),
            (2, 1.0, 1, 1, 1, 1 / 3),
            (3, 0.5, 3, 2, 2 / 3, 2 / 3),
        ],
    ),
    # At false-negative cost 1, no review ties with reviewing case a. At 2, three thresholds cost 5.
    "cost_threshold": (
        lambda cases_df, group_cols: review.cost_thresholds(
            cases_df, group_cols, [1, 2, 3]
        ),
        [(1, None, 0, 3, 3), (2, 1.0, 1, 2, 5), (3, 0.2, 5, 0, 5)],
    ),
    "roc_auc_intervals": (
        reliability.auc_intervals,
        [(13 / 18, AUC_STANDARD_ERROR, 13 / 18 - 1.959964 * AUC_STANDARD_ERROR, 1.0)],
    ),
    # The 95% Wilson interval for one positive in three cases is 0.061492 to 0.792340.
    "score_calibration": (
        lambda cases_df, group_cols: reliability.calibration_table(
            cases_df, group_cols, n_bands=2
        ),
        [
            (1, 3, 0.5 / 3, 0.73 / 3, 1 / 3, 0.061492, 0.792340, True),
            (2, 3, 2 / 3, 0.5 / 3, 2 / 3, 0.207660, 0.938508, True),
        ],
    ),
}


def december(day):
    return date(2025, 12, day)


def queue_of(bank):
    scores_df = bank.table("screening_scores")
    return review.review_queue(
        scores_df, bank.keys, bank.postings, bank.reviews, size=2
    )


def make_feature_query(add_features, feature_cols):
    return lambda bank: add_features(bank.accounts).select("cuenta", *feature_cols)


PHONE_FIELDS = {"os": "iOS", "device_name": "Tab"}
FOREIGN_BIRTH_FIELDS = {"pais_de_nacimiento": "FR", "pais_residencia_ok": "No Info"}
BANK = {
    "raw_accounts": [
        account(
            "1",
            fecha_de_nacimiento="20001231",
            profesion=" cook ",
            ingresos="0",
            **PHONE_FIELDS
        ),
        account(
            "2",
            fecha_de_nacimiento="20010105",
            dato_persona_titular="H",
            **PHONE_FIELDS,
            **FOREIGN_BIRTH_FIELDS
        ),
        account("3", fecha_de_nacimiento=None, pais_residencia_ok="es", ingresos="-1"),
    ],
    "raw_movements": [
        *(
            make_posting("1", december(day), amount)
            for day, amount in [(1, 900), (1, -900), (7, 1000)]
        ),
        make_posting("1", december(8), -899.99),
        make_posting("1", date(2026, 1, 1), 5),
        make_posting("2", december(31), 0, "NOMINA"),
    ],
    "screening_scores": [
        dict(cuenta=key, screener="s", scored_on=december(day), score=score)
        for key, day, score in [
            ("1", 9, 0.9),
            ("3", 9, 0.4),
            ("2", 9, 0.4),
            ("3", 1, 1.0),
        ]
    ],
    "account_labels": [
        dict(case_id=1, cuenta="1", is_mule=True, decided_on=december(9)),
        dict(case_id=2, cuenta="2", is_mule=True, decided_on=december(10)),
    ],
}
# The inter-arrival times for account 1 are 0, 6 and 1 days.
GAP_SD = math.sqrt(62) / 3

BANK_EXAMPLES = {
    "review_queue": (
        queue_of,
        [
            ("s", 1, "2", december(9), 0.4, 1, 0.0, 0.0, december(31)),
            ("s", 2, "3", december(9), 0.4, 0, 0.0, 0.0, None),
        ],
    ),
    "kyc_features": (
        make_feature_query(static.with_kyc_features, static.KYC_FEATURES),
        [
            ("1", "25_34", False, False, 0, "COOK", 0.0),
            ("2", "under_25", True, None, 1, None, None),
            ("3", None, False, False, 1, None, None),
        ],
    ),
    "device_features": (
        make_feature_query(static.with_device_features, static.DEVICE_FEATURES),
        [("1", False, 2, 1), ("2", False, 2, 1), ("3", True, None, None)],
    ),
    "rolling_features": (
        lambda bank: temporal.rolling_features(bank.daily, [7]),
        [
            ("1", december(1), 2, 900, -900),
            ("1", december(7), 3, 1900, -900),
            ("1", december(8), 2, 1000, -899.99),
            ("2", december(31), 1, 0, 0),
        ],
    ),
    "recency_features": (
        lambda bank: temporal.recency_features(bank.daily, bank.accounts),
        [("1", 23, 24, 23, None), ("2", 0, 0, None, 0), ("3", None, None, None, None)],
    ),
    "inter_arrival": (
        lambda bank: temporal.inter_arrival(bank.daily),
        [("1", 3, 0, 6, 7 / 3, 1, GAP_SD), ("2", 0, None, None, None, None, None)],
    ),
    "burstiness": (
        lambda bank: temporal.burstiness_features(bank.daily),
        [
            ("1", 3, (GAP_SD - 7 / 3) / (GAP_SD + 7 / 3), december(1), 0.5),
            ("2", 0, None, december(31), 1.0),
        ],
    ),
    # 900 counts as near the 1,000 limit; 899.99 and 1,000 do not. Zero is not a round amount.
    "amount_pattern_features": (
        lambda bank: behaviour.amount_pattern_features(bank.postings, limits=[1000]),
        [("1", 4, 3, 0.5, 0.75, 0.5), ("2", 1, 1, 1.0, 0.0, 0.0)],
    ),
    # Account 1's balance is -0.01 for 6 days, 999.99 for 1 day, and exactly 100 for 24 days.
    "balance_features": (
        lambda bank: temporal.balance_features(
            temporal.daily_balances(bank.daily, bank.accounts), AS_OF, low_balance=100
        ),
        [("1", 31, -0.01, 999.99, 3399.93 / 31, 6 / 31), ("2", 1, 100, 100, 100, 0)],
    ),
}


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()), key=lambda row: str(row[:2]))
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.mark.parametrize("name", METRIC_EXAMPLES)
def test_metric_reports_match_expected_values(spark, name):
    rows = [(*case, "only") for case in CASES]
    cases_df = small_table(
        spark, rows, "cuenta string, score double, label int, run string"
    )
    build_report, expected = METRIC_EXAMPLES[name]
    assert_rows(build_report(cases_df, ["run"]).drop("run"), expected)
    assert build_report(cases_df.limit(0), ["run"]).isEmpty()


@pytest.mark.parametrize("name", BANK_EXAMPLES)
def test_ledger_queries_match_expected_values(spark, tmp_path, name):
    query, expected = BANK_EXAMPLES[name]
    assert_rows(query(Ledger(spark, write_bank(tmp_path / "three", **BANK))), expected)
    assert query(Ledger(spark, write_bank(tmp_path / "none"))).isEmpty()


def test_label_drift(spark):
    baseline_day = date(2024, 12, 31)
    q1_start = date(2025, 1, 1)
    q2_start = date(2025, 4, 1)
    rows = [(baseline_day, int(n < 2)) for n in range(10)] + [
        (q1_start, int(n < 8)) for n in range(10)
    ]
    accounts_df = small_table(
        spark, [*rows, (q2_start, None), (None, 1)], "day date, label int"
    )
    # Each contingency table cell is 3 away from its expected count of 5, so chi-square is 4 * 9 / 5.
    expected = [
        (q1_start, 10, 10, 0.8, 10, 0.2, 7.2, 0.007290, True),
        (q2_start, 1, 0, None, 10, 0.2, None, None, False),
    ]
    assert_rows(label_drift(accounts_df, "day", q1_start), expected)
    assert label_drift(accounts_df.limit(0), "day", q1_start).isEmpty()


def test_weight_of_evidence(spark):
    rows = [(1.0, 0), (1.0, 0), (1.0, 0), (1.0, 1), (2.0, 1), (None, 0)]
    accounts_df = small_table(spark, [*rows, (9.0, None)], "x double, label int")
    # With additive smoothing of 0.5 per bin, positives are 3:3:1 of 7 and negatives 7:1:3 of 11.
    woe = [math.log(33 / 49), math.log(33 / 7), math.log(11 / 21)]
    information_value = (-16 * woe[0] + 26 * woe[1] - 10 * woe[2]) / 77
    columns = ["n_positive", "n_negative", "woe", "information_value"]
    expected = [
        (0, 1, woe[2], information_value),
        (1, 0, woe[1], information_value),
        (1, 3, woe[0], information_value),
    ]
    assert_rows(weight_of_evidence(accounts_df, ["x"]).select(*columns), expected)
    assert weight_of_evidence(accounts_df.limit(0), ["x"]).isEmpty()
