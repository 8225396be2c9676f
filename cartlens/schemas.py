"""Explicit input schemas and column lists for derived tables.

All timestamps are timezone-naive. Raw fields remain strings until they are cast once, during
cleaning.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The fields of a raw activity record, in export order.
RAW_FIELDS = """
    user_id first_name last_name email date_of_birth phone_number address city state
    postal_code country company job_title ip_address is_active login_time logout_time
    account_created account_updated account_deleted session_duration_minutes product_id
    product_name price purchase_status user_agent
""".split()

# Raw fields that cleaning never reads, so they are optional in input files.
UNUSED_RAW_FIELDS = ["phone_number", "city", "postal_code", "country", "product_id"]

TIME_FIELDS = [
    "login_time",
    "logout_time",
    "account_created",
    "account_updated",
    "account_deleted",
]
NUMBER_FIELDS = ["session_duration_minutes", "price"]
PLATFORM_COLUMNS = ["device_type", "os", "browser"]

# The composite key of a purchase attempt, and its valid statuses.
ATTEMPT_KEY = ["user_id", "login_time", "product_name"]
VALID_STATUSES = ["pending", "completed", "failed"]

# Columns retained by cleaning, before the platform columns are added.
CANONICAL_COLUMNS = """
    user_id transact_id first_name last_name email date_of_birth address state country
    company job_title ip_address is_active login_time logout_time account_created
    account_updated account_deleted session_duration_minutes product_name price
    purchase_status user_agent
""".split()

CLEANED_COLUMNS = CANONICAL_COLUMNS + PLATFORM_COLUMNS
ACTIVITY_COLUMNS = [name for name in CLEANED_COLUMNS if name != "transact_id"]

WAREHOUSE_TYPES: dict[str, DataType] = {
    "date_of_birth": DateType(),
    "load_date": DateType(),
    **dict.fromkeys(TIME_FIELDS, TimestampNTZType()),
    **dict.fromkeys(NUMBER_FIELDS, DecimalType(10, 2)),
}


def build_schema(columns: list[str], **types: DataType) -> StructType:
    """Build a schema of nullable columns, using ``StringType`` unless overridden in ``types``."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


RAW_SCHEMA = build_schema(["row_id", *RAW_FIELDS], row_id=LongType())
ACTIVITY_SCHEMA = build_schema(ACTIVITY_COLUMNS, **WAREHOUSE_TYPES)
LOAD_SCHEMA = build_schema(["load_date", *ACTIVITY_COLUMNS], **WAREHOUSE_TYPES)
MESSAGE_SCHEMA = build_schema(
    ["message_id", "sent_at", "payload"],
    message_id=LongType(),
    sent_at=TimestampNTZType(),
)
FILE_SCHEMA = build_schema(["file_name", "content"])
AGENT_SCHEMA = build_schema(["row_id", "user_agent"], row_id=LongType())
AGENT_RULE_SCHEMA = build_schema(
    ["position", "kind", "pattern", "label"], position=LongType()
)
