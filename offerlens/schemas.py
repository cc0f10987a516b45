"""Campaign constants and table schemas.

Each schema is an ordered mapping from column name to Spark type; `to_ddl` converts it to a DDL string.
"""

from collections.abc import Mapping

# Event names as the app logs them.
RECEIVED = "offer received"
VIEWED = "offer viewed"
COMPLETED = "offer completed"
TRANSACTION = "transaction"
OFFER_EVENTS = (RECEIVED, VIEWED, COMPLETED)

# Offer types in the portfolio. Informational offers have no reward and cannot convert.
REWARDED_TYPES = ("bogo", "discount")
OFFER_TYPES = (*REWARDED_TYPES, "informational")

# Sentinel value that the sign-up form stores when a member does not provide an age.
UNKNOWN_AGE = 118

PORTFOLIO_SCHEMA = {
    "id": "string",
    "offer_type": "string",
    "difficulty": "int",
    "reward": "int",
    "duration": "double",
    "channels": "array<string>",
}

MEMBER_PROFILE_SCHEMA = {
    "id": "string",
    "gender": "string",
    "age": "int",
    "became_member_on": "int",
    "income": "double",
}

TRANSCRIPT_SCHEMA = {
    "person": "string",
    "event": "string",
    "time": "int",
    "value": "struct<`offer id`:string,offer_id:string,amount:double,reward:double>",
}

LINES_SCHEMA = {"line_id": "bigint", "file_name": "string", "line": "string"}

PROFILES_SCHEMA = {
    "person": "string",
    "became_member_on": "date",
    "gender": "string",
    "age": "int",
    "income": "double",
}

OFFERS_SCHEMA = {
    "person": "string",
    "id_unique": "string",
    "offer_received_time": "double",
    "offer_viewed_time": "double",
    "offer_completed_time": "double",
    **PORTFOLIO_SCHEMA,
    "offer_end_time": "double",
    "viewed_binary": "int",
    "viewed_on_time": "int",
    "completed_binary": "int",
    "completed_on_time": "int",
    "completed_after_viewing": "int",
}

CUSTOMER_ROLLUP_SCHEMA = {
    "gender": "string",
    "age": "int",
    "person": "string",
    "became_member_on": "date",
    "income": "double",
    "total_amount": "double",
    "total_rewarded": "double",
    "transactions_num": "bigint",
    "offers_received": "bigint",
    "offers_viewed": "bigint",
    "offers_completed": "bigint",
    "bogo_received": "bigint",
    "bogo_viewed": "bigint",
    "bogo_completed": "bigint",
    "discount_received": "bigint",
    "discount_viewed": "bigint",
    "discount_completed": "bigint",
    "informational_received": "bigint",
    "informational_viewed": "bigint",
    "total_bogo": "double",
    "total_discount": "double",
}

# Derived customer features, each defined as a (numerator, denominator) pair of rollup columns.
AVERAGE_SIZES = {
    "avg_order_size": ("total_amount", "transactions_num"),
    "avg_reward_size": ("total_rewarded", "offers_completed"),
    "avg_bogo_size": ("total_bogo", "bogo_completed"),
    "avg_discount_size": ("total_discount", "discount_completed"),
}
RATES = {
    "offers_rr": ("offers_viewed", "offers_received"),
    "offers_cvr": ("offers_completed", "offers_viewed"),
    "bogo_rr": ("bogo_viewed", "bogo_received"),
    "bogo_cvr": ("bogo_completed", "bogo_viewed"),
    "discount_rr": ("discount_viewed", "discount_received"),
    "discount_cvr": ("discount_completed", "discount_viewed"),
    "informational_rr": ("informational_viewed", "informational_received"),
}

CUSTOMERS_SCHEMA = {
    **CUSTOMER_ROLLUP_SCHEMA,
    "became_member_on": "string",
    **dict.fromkeys([*AVERAGE_SIZES, *RATES], "double"),
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
