"""Column names, layouts and constants for the bank's tables."""

from dataclasses import dataclass
from datetime import date

KEY = "cuenta"
LABEL = "label"

# Balance snapshot date, used as the reference date for age and recency.
AS_OF = date(2025, 12, 31)

# Accounts and transactions before TRAIN_END form the training period. The validation period runs
# from there to VALIDATION_END.
TRAIN_END = date(2025, 1, 1)
VALIDATION_END = date(2025, 7, 1)

HOLDER = "dato_persona_titular"
BALANCE = "balance_2025_12_31"
PLACE_COLUMNS = (
    "pais_de_nacimiento",
    "pais_de_nacionalidad_titular",
    "pais_residencia_ok",
    "provincia_ok",
)
DEVICE_COLUMNS = ("os", "device_name", "device_brand", "device_model")

# Keywords for each transaction category. The first matching rule takes precedence.
CATEGORY_RULES = {
    "bizum": ("BIZUM",),
    "transfer": ("TRANSFER",),
    "interest": ("INTERES",),
    "salary": ("NOMINA", "SALARIO"),
    "opening": ("APERTURA",),
    "investment": ("FONDOS", "INVERSI"),
    "seizure": ("EMBARGO",),
    "card": ("TARJETA", "VENTA", "COMPRA"),
    "fee": ("COMISION", "CARGO"),
}
OTHER_CATEGORY = "other"
CATEGORIES = (*CATEGORY_RULES, OTHER_CATEGORY)
CATEGORY_COUNTS = tuple(f"n_tx_{category}" for category in CATEGORIES)

AGGREGATE_COLUMNS = (
    "n_transactions",
    "n_credits",
    "n_debits",
    "total_credit",
    "total_debit",
    "gross_volume",
    "mean_abs_amount",
    "max_abs_amount",
    "first_tx_date",
    "last_tx_date",
    "n_unique_descriptions",
    "net_flow",
    "tx_window_days",
    "days_since_last_tx",
    *CATEGORY_COUNTS,
)

# Master table columns treated as numeric in modelling and profiling.
NUMERIC_COLUMNS = (
    BALANCE,
    "age_years",
    *(name for name in AGGREGATE_COLUMNS if not name.endswith("_date")),
)


@dataclass(frozen=True)
class Layout:
    """Column layout for one export type. All source columns are strings.

    ``headers`` maps CSV headers to column names where the header is not simply the uppercased
    name. ``derived`` lists the columns added during preprocessing.
    """

    kind: str
    columns: tuple[str, ...]
    required: tuple[str, ...]
    headers: dict[str, str]
    derived: tuple[str, ...]

    def header_of(self, column: str) -> str:
        """Return the source CSV header for ``column``."""
        header_overrides = {name: header for header, name in self.headers.items()}
        return header_overrides.get(column, column.upper())


ACCOUNTS = Layout(
    kind="accounts",
    columns=(
        KEY,
        HOLDER,
        "tipo_de_persona_titular",
        "fecha_de_nacimiento",
        *PLACE_COLUMNS,
        "tipo_de_documento",
        *DEVICE_COLUMNS,
        BALANCE,
        "profesion",
        "ingresos",
    ),
    required=(KEY, "fecha_de_nacimiento", *PLACE_COLUMNS, "tipo_de_documento", BALANCE),
    headers={
        "TIPO_DE_PERSONA_TIULAR": "tipo_de_persona_titular",
        "SALDO_31/12/2025": BALANCE,
    },
    derived=("age_years", "n_records", *AGGREGATE_COLUMNS),
)

MOVEMENTS = Layout(
    kind="movements",
    columns=(
        KEY,
        "fecoper",
        "fecvalor",
        "efecbruto",
        "indcarabo",
        "desmovefec",
        "tipoper",
        "observac",
        "tipprod",
    ),
    required=(KEY, "fecoper", "fecvalor", "efecbruto", "indcarabo", "desmovefec"),
    headers={},
    derived=("signed_amount", "is_credit", "is_debit", "tx_category", "reason"),
)

ACCOUNT_COLUMNS = (*ACCOUNTS.columns, "age_years")
MASTER_COLUMNS = (*ACCOUNT_COLUMNS, *AGGREGATE_COLUMNS)
