"""Static account features from know-your-customer (KYC) and device data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.numeric import positive_part
from ledgersift.functions.parsing import parse_number
from ledgersift.functions.text import null_if_placeholder, tidy_and_repair
from ledgersift.operators.lookup import lookup_join
from ledgersift.operators.quantiles import cumulative_counts, quantile
from ledgersift.schema import DEVICE_COLUMNS, HOLDER, KEY, PLACE_COLUMNS
from ledgersift.sources.scratch import checkpoint

# Inclusive lower bound of each age band, in descending order.
AGE_BANDS = {"65_plus": 65, "50_64": 50, "35_49": 35, "25_34": 25, "under_25": 0}

KYC_FEATURES = (
    "age_band",
    "born_elsewhere",
    "lives_elsewhere",
    "n_missing",
    "profession",
    "stated_income",
)
DEVICE_FEATURES = ("device_missing", "n_device_accounts", "n_device_holders")


def with_kyc_features(accounts: DataFrame) -> DataFrame:
    """Add ``KYC_FEATURES`` to cleaned accounts.

    The ``*_elsewhere`` flags mark countries that differ from the holder's nationality.
    """
    age = F.col("age_years")
    income = F.col("stated_income")
    nationality = F.lower("pais_de_nacionalidad_titular")
    kyc_columns = ("age_years", *PLACE_COLUMNS)
    return accounts.withColumns(
        {
            "age_band": F.coalesce(
                *(F.when(age >= low, band) for band, low in AGE_BANDS.items())
            ),
            "born_elsewhere": F.lower("pais_de_nacimiento") != nationality,
            "lives_elsewhere": F.lower("pais_residencia_ok") != nationality,
            "n_missing": sum(F.col(name).isNull().cast("int") for name in kyc_columns),
            "profession": tidy_and_repair("profesion"),
            "stated_income": parse_number("ingresos"),
        }
    ).withColumns(
        {
            "profession": F.upper(null_if_placeholder("profession")),
            "stated_income": F.when(income >= 0, income),
        }
    )


def holder_or_null() -> Column:
    """Return the holder code, or null if it is empty."""
    return F.when(F.col(HOLDER) != "", F.col(HOLDER))


def with_device_features(accounts: DataFrame) -> DataFrame:
    """Add ``DEVICE_FEATURES``: account and holder counts grouped by ``DEVICE_COLUMNS``.

    Only shared devices are joined back. Most devices have a single account, so their counts can
    be derived from that account's row.
    """
    has_device = ~F.col("device_missing")
    accounts = accounts.withColumn(
        "device_missing", F.coalesce(*DEVICE_COLUMNS).isNull()
    )
    shared_devices = (
        accounts.filter(has_device)
        .groupBy(*DEVICE_COLUMNS)
        .agg(
            F.count("*").alias("n_device_accounts"),
            F.count_distinct(holder_or_null()).alias("n_device_holders"),
        )
        .filter(F.col("n_device_accounts") > 1)
    )
    defaults = {
        "n_device_accounts": F.lit(1),
        "n_device_holders": holder_or_null().isNotNull(),
    }
    counts = {
        name: F.when(has_device, F.coalesce(name, default.cast("long")))
        for name, default in defaults.items()
    }
    return lookup_join(accounts, shared_devices, DEVICE_COLUMNS).withColumns(counts)


def income_consistency(
    accounts: DataFrame, transactions: DataFrame, year: int
) -> DataFrame:
    """Compare each account's inflow in ``year`` to its stated income and same-profession peers."""
    inflows = (
        transactions.filter(F.year("fecoper") == year)
        .groupBy(KEY)
        .agg(F.round(F.sum(positive_part("signed_amount")), 2).alias("inflow"))
    )
    income_df = checkpoint(
        with_kyc_features(accounts)
        .select(KEY, "profession", "stated_income")
        .join(inflows, KEY, "left")
        .fillna(0, ["inflow"])
        .withColumn("income_ratio", F.try_divide("inflow", "stated_income"))
    )
    peer_counts = cumulative_counts(
        income_df.dropna(subset=["profession"]), ["profession"], "inflow"
    )
    medians = peer_counts.groupBy("profession").agg(
        quantile(0.5, "inflow").alias("peer_median")
    )
    percentiles = peer_counts.select(
        "profession",
        "inflow",
        (F.col("cum_n") / F.col("total_n")).alias("peer_percentile"),
    )
    return lookup_join(
        lookup_join(income_df, medians, ["profession"]),
        percentiles,
        ["profession", "inflow"],
    )
