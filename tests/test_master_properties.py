"""Property-based tests of master table invariants. All rows and malformed values are synthetic."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ledgersift.plans.ledger import Ledger
from ledgersift.preprocessing.accounts import clean_accounts
from ledgersift.preprocessing.aggregates import account_aggregates, build_master
from ledgersift.preprocessing.transactions import clean_transactions
from ledgersift.schema import CATEGORY_COUNTS
from tests.banks import account, write_bank
from tests.support import assert_same_rows, index_by_key, run_reference_sql

KEYS = st.sampled_from(["1", " 1", "01", "a", "A", "Ã±", "ñ", " ", "", None])
DAYS = st.dates().map("{:%Y%m%d}".format) | st.sampled_from(
    ["20250101", "20251231", None]
)
WORDS = st.lists(
    st.sampled_from(["bizum", "CARGO", "ventanilla", "Ã“", "ó", " ", "\t", "\xa0"])
)
POSTINGS = st.fixed_dictionaries(
    {
        "cuenta": KEYS,
        "fecoper": DAYS,
        "efecbruto": st.one_of(
            st.floats(-1e5, 1e5).map(repr), st.text("1.,e- ", max_size=3)
        ),
        "indcarabo": st.sampled_from(["+", "-", " -", "?", None]),
        "desmovefec": st.one_of(WORDS.map("".join), st.none()),
    }
)
ACCOUNTS = st.builds(account, KEYS, fecha_de_nacimiento=DAYS)


@settings(max_examples=8, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(ACCOUNTS, min_size=8), st.lists(POSTINGS, min_size=40), st.integers(1, 5)
)
def test_master_invariants_hold_for_arbitrary_exports(
    spark, tmp_path_factory, accounts, postings, n_partitions
):
    tables = {"raw_accounts": accounts, "raw_movements": postings}
    ledger = Ledger(spark, write_bank(tmp_path_factory.mktemp("bank"), **tables))
    master_df = build_master(
        clean_accounts(ledger.raw_accounts.repartition(n_partitions)),
        account_aggregates(
            clean_transactions(ledger.raw_movements.repartition(n_partitions))
        ),
    )
    rows = list(index_by_key(master_df, "cuenta").values())

    assert_same_rows(rows, run_reference_sql("master_dataset", ledger.data_dir))
    for row in rows:
        assert sum(row[name] for name in CATEGORY_COUNTS) == row["n_transactions"]
        assert row["n_credits"] + row["n_debits"] <= row["n_transactions"]
        assert row["total_debit"] <= 0 <= row["total_credit"]
