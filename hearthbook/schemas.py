"""Schemas and join keys for the input tables and ledger layers."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

HOUSEHOLD_KEY = ["household_id"]

# Banks provide no transaction ID. Across sources, only the date and absolute amount are comparable.
MATCH_KEY = ["household_id", "transaction_date", "amount"]

# Across extracts from the same bank, the direction, account and description are also comparable.
IDENTITY_KEY = [*MATCH_KEY, "transaction_type", "account_name", "original_description"]

# Bank-assigned labels, which may change between extracts.
BANK_LABEL_COLUMNS = [
    "source_transaction_type",
    "source_category",
    "source_subcategory",
]

# Unique sort key that orders staged rows by arrival.
ARRIVAL_ORDER = ["loaded_at", "extract_id", "line_no"]


def layout(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# ``amount`` is unsigned and ``transaction_type`` gives its direction. The ``source_`` columns and
# ``original_description`` come from the bank; their unprefixed counterparts are edited manually.
TRANSACTION = layout(
    household_id=BIGINT,
    transaction_owner=TEXT,
    transaction_date=DATE,
    amount=MONEY,
    source_transaction_type=TEXT,
    transaction_type=TEXT,
    account_name=TEXT,
    source_category=TEXT,
    category=TEXT,
    source_subcategory=TEXT,
    subcategory=TEXT,
    original_description=TEXT,
    description=TEXT,
    itemized=BOOLEAN,
    shared=BOOLEAN,
    amount_owed_to_partner=MONEY,
    merchant=TEXT,
    labels=TEXT,
    tags=TEXT,
)

LEDGER = layout(
    layout(row_id=BIGINT), TRANSACTION, strictly_shared=BOOLEAN, date_updated=DATE
)

SILVER = layout(
    layout(extract_id=BIGINT, line_no=BIGINT), TRANSACTION, loaded_at=TIMESTAMP
)

# ``amount`` is signed, and the type and labels come from the bank.
STAGED = layout(
    extract_id=BIGINT,
    line_no=BIGINT,
    household_id=BIGINT,
    loaded_at=TIMESTAMP,
    transaction_date=DATE,
    amount=MONEY,
    transaction_type=TEXT,
    account_name=TEXT,
    category=TEXT,
    subcategory=TEXT,
    description=TEXT,
)

# Natural key that identifies a bank transaction across extracts.
STAGED_KEY = layout(
    household_id=BIGINT,
    transaction_date=DATE,
    amount=MONEY,
    account_name=TEXT,
    description=TEXT,
)


def _build_history_schema(date_type: DataType) -> StructType:
    return layout(
        household_id=BIGINT,
        transaction_owner=TEXT,
        transaction_date=date_type,
        description=TEXT,
        original_description=TEXT,
        amount=MONEY,
        transaction_type=TEXT,
        category=TEXT,
        subcategory=TEXT,
        account_name=TEXT,
        itemized=BOOLEAN,
        labels=TEXT,
        merchant=TEXT,
        shared=BOOLEAN,
        tags=TEXT,
        amount_owed_to_partner=MONEY,
        row_id=BIGINT,
        serial_id=BIGINT,
    )


RAW_HISTORY = _build_history_schema(TEXT)
HISTORY = _build_history_schema(DATE)

# ``amount`` is signed, and ``category`` actually holds a subcategory name.
REVIEW = layout(
    household_id=BIGINT,
    transaction_owner=TEXT,
    transaction_date=DATE,
    description=TEXT,
    original_description=TEXT,
    amount=MONEY,
    transaction_type=TEXT,
    category=TEXT,
    subcategory=TEXT,
    account_name=TEXT,
)

SHEET_POSITION = layout(sheet_id=BIGINT, row_no=BIGINT, household_id=BIGINT)

SHEET = layout(
    SHEET_POSITION,
    date_text=TEXT,
    description=TEXT,
    institution=TEXT,
    account=TEXT,
    category=TEXT,
    is_hidden=TEXT,
    is_pending=TEXT,
    amount_text=TEXT,
)

NORMALIZED_SHEET = layout(
    SHEET_POSITION,
    transaction_owner=TEXT,
    date_text=TEXT,
    description=TEXT,
    original_description=TEXT,
    amount=MONEY,
    transaction_type=TEXT,
    category=TEXT,
    subcategory=TEXT,
    account_name=TEXT,
    itemized=BOOLEAN,
    labels=TEXT,
    merchant=TEXT,
    shared=BOOLEAN,
    tags=TEXT,
    automatic_actions=TEXT,
)

DOWNLOADS = layout(
    export_id=BIGINT,
    household_id=BIGINT,
    file_name=TEXT,
    downloaded_at=TIMESTAMP,
    file_text=TEXT,
)

SHEET_FILES = layout(sheet_id=BIGINT, household_id=BIGINT, file_text=TEXT)

LEDGER_UPLOADS = layout(
    upload_id=BIGINT, household_id=BIGINT, uploaded_at=TIMESTAMP, file_text=TEXT
)

ACCOUNT_OWNERS = layout(household_id=BIGINT, account=TEXT, transaction_owner=TEXT)

SUBCATEGORY_STATS = layout(
    household_id=BIGINT, subcategory=TEXT, total_in_subcategory_over_alltime=MONEY
)

TAXONOMY = layout(subcategory=TEXT, category=TEXT)

ALIASES = layout(old_name=TEXT, new_name=TEXT)

RULES = layout(
    rule_no=BIGINT,
    match_field=TEXT,
    match_kind=TEXT,
    match_text=TEXT,
    transaction_type=TEXT,
    subcategory=TEXT,
)
