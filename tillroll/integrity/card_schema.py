"""Schema definitions for the card account and transaction tables."""

from tillroll.integrity.schema import (
    NOT_NEGATIVE,
    REQUIRED,
    Field,
    ForeignKey,
    Table,
    build_schema,
)

ACCOUNTS = Table(
    "card_accounts",
    "One row per card holder",
    (
        Field("id_client", "bigint", "Account", (REQUIRED, NOT_NEGATIVE)),
        Field("limit_sum", "bigint", "Card limit in whole money units"),
    ),
    primary=True,
    numbered=True,
)

TRANSACTIONS = Table(
    "card_transactions",
    "Payments and refunds",
    (
        Field(
            "id_transaction",
            "bigint",
            "Transaction, in posting order",
            (REQUIRED, NOT_NEGATIVE),
        ),
        Field("id_client", "bigint", "Account", (REQUIRED, NOT_NEGATIVE)),
        Field("transaction_date", "bigint", "The day, as the number yyyymmdd"),
        Field("transaction_time", "bigint", "The time, as the number hhmm"),
        Field(
            "transaction_sum",
            "bigint",
            "Amount in whole money units; negative for a refund",
        ),
    ),
    primary=True,
    numbered=True,
    foreign_keys=(ForeignKey("id_client", "card_accounts", cascade=True),),
)

CARD_SCHEMA = build_schema(ACCOUNTS, TRANSACTIONS)
