"""Building the feature table runs the expensive cleaning step only once."""

from datetime import date

from pyspark.sql import functions as F

from ledgersift.features.table import build_unlabelled_features
from ledgersift.plans.ledger import Ledger
from tests.banks import account, make_posting, write_bank


def test_every_account_is_computed_once(spark, tmp_path):
    keys = [str(i) for i in range(40)]
    data_dir = write_bank(
        tmp_path,
        raw_accounts=[account(key) for key in keys],
        raw_movements=[make_posting(key, date(2025, 3, 1), 10) for key in keys],
    )
    ledger = Ledger(spark, data_dir)
    n_udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def get_device_name(key):
        n_udf_calls.add(1)
        return f"device {int(key) // 2}"

    accounts_df = ledger.accounts.withColumn("device_name", get_device_name("cuenta"))
    rows = build_unlabelled_features(accounts_df, ledger.postings).collect()
    assert {row.cuenta: row.n_device_accounts for row in rows} == dict.fromkeys(keys, 2)
    assert n_udf_calls.value == len(keys)
