"""Declared layouts of the CRM exports.

Exports are landed exactly as delivered, so every CRM column is text. Reading
with these schemas (never an inferred one) keeps a stray value from changing a
column's type from one delivery to the next.
"""

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


OPPORTUNITY_COLUMNS = (
    "opportunity_id",
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
)
ACCOUNT_COLUMNS = (
    "account",
    "sector",
    "year_established",
    "revenue",
    "employees",
    "office_location",
    "subsidiary_of",
)
PRODUCT_COLUMNS = ("product", "series", "sales_price")
SALES_TEAM_COLUMNS = ("sales_agent", "manager", "regional_office")
CONTRACT_TERM_COLUMNS = ("opportunity_id", "contract_months")

OPPORTUNITIES = _text(*OPPORTUNITY_COLUMNS)
ACCOUNTS = _text(*ACCOUNT_COLUMNS)
PRODUCTS = _text(*PRODUCT_COLUMNS)
SALES_TEAMS = _text(*SALES_TEAM_COLUMNS)
CONTRACT_TERMS = _text(*CONTRACT_TERM_COLUMNS)

OPPORTUNITY_CHANGES = T.StructType(
    [T.StructField("change_id", T.LongType(), True), T.StructField("change_type", T.StringType(), True)]
    + [T.StructField(n, T.StringType(), True) for n in OPPORTUNITY_COLUMNS]
    + [
        T.StructField("changed_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

QUOTAS = T.StructType([T.StructField("quota_id", T.LongType(), True), *_text("sales_agent", "quarter", "quota_amount")])

# The four CRM exports, in landing order, with their key column.
CRM_EXPORTS = {
    "opportunities": (OPPORTUNITIES, "opportunity_id"),
    "accounts": (ACCOUNTS, "account"),
    "products": (PRODUCTS, "product"),
    "sales_teams": (SALES_TEAMS, "sales_agent"),
}

EXPORT_SCHEMAS = {
    "opportunities": OPPORTUNITIES,
    "accounts": ACCOUNTS,
    "products": PRODUCTS,
    "sales_teams": SALES_TEAMS,
    "contract_terms": CONTRACT_TERMS,
    "opportunity_changes": OPPORTUNITY_CHANGES,
    "quotas": QUOTAS,
}
