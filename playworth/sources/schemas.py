"""Warehouse table schemas and input schema validation.

A schema maps column names to SQL types. All columns are nullable and rows may be duplicated.
Inconsistent column names (``brandid``, ``updatedat``) match those in the warehouse.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

Schema = Mapping[str, str]

PLAYERS: Schema = {
    "id": "bigint",
    "gpid": "bigint",
    "accountid": "bigint",
    "brandid": "string",
}

CONSENT: Schema = {
    "player_id": "bigint",
    "brand_id": "string",
    "product_type": "string",
    "channel_type": "string",
    "is_marketing_consent": "boolean",
    "marketing_consent_updated_at": "timestamp_ntz",
}

GAME_LIMITS: Schema = {
    "gp_id": "bigint",
    "brandid": "string",
    "casino": "boolean",
    "slot": "boolean",
    "livedealer": "boolean",
    "updatedat": "timestamp_ntz",
}

ACCOUNTS: Schema = {
    "gp_id": "bigint",
    "brand_id": "string",
    "is_self_excluded": "boolean",
    "is_promotion_enabled": "boolean",
    "updated_at": "timestamp_ntz",
}

ACCOUNT_STATUS: Schema = {
    "gp_id": "bigint",
    "brand_id": "string",
    "status": "string",
    "updated_at": "timestamp_ntz",
}

WALLETS: Schema = {
    "account_id": "bigint",
    "brand_id": "string",
    "is_active": "boolean",
    "updated_at": "timestamp_ntz",
}

GAME_RTP: Schema = {
    "game_code": "string",
    "game_rtp": "decimal(6,4)",
    "updated_at": "timestamp_ntz",
}

_BET_SCALE = 5

GAMEPLAY: Schema = {
    "aggregated_at": "date",
    "gp_id": "bigint",
    "ggpass_id": "string",
    "nickname": "string",
    "brand_id": "string",
    "site_id": "string",
    "category_id": "string",
    "game_type": "string",
    "general_game_type": "string",
    "bet": f"decimal(18,{_BET_SCALE})",
    "ggr": "decimal(20,7)",
}

# Some warehouses store bets with seven decimal places, the same scale as GGR.
HIGH_PRECISION_BET_TYPE = "decimal(20,7)"

# Only jobs that track gameplay ingestion need the load timestamp.
INGESTED_GAMEPLAY: Schema = {**GAMEPLAY, "loaded_at": "timestamp_ntz"}

# Columns of the weekly CSV file, in the order the extraction job writes them.
WEEKLY_COLUMNS = (
    "game_week",
    "ggpass_id",
    "cid",
    "nickname",
    "brand_id",
    "site_id",
    "top_category",
    "bet",
    "ggr",
    "theo_win",
    "days_played",
)
WEEKLY_RAW: Schema = dict.fromkeys(WEEKLY_COLUMNS, "string")
WEEKLY_EXPORT: Schema = {"line_no": "bigint", **WEEKLY_RAW}

COHORT: Schema = {
    "ggpass_id": "string",
    "row_no": "bigint",
    "cluster": "int",
    "cb_amount": "bigint",
    "avg_weekly_theo_win": "double",
    "avg_weekly_days_played": "double",
    "brand_id": "string",
    "site_id": "string",
    "top_category": "string",
}

# User list columns required by the return projection.
PRICED_USERS: Schema = {
    name: COHORT[name]
    for name in (
        "ggpass_id",
        "cb_amount",
        "avg_weekly_theo_win",
        "avg_weekly_days_played",
    )
}

BONUS_OFFERS: Schema = {
    "offer_id": "bigint",
    "ggpass_id": "string",
    "sent_at": "timestamp_ntz",
    "is_control": "boolean",
    "cb_amount": "bigint",
    "redeemed_at": "timestamp_ntz",
    "cash_paid": "decimal(12,2)",
}

# A test mailing's randomly assigned bonus (0 for the control group) and its one-week outcomes.
BONUS_TRIALS: Schema = {
    "trial_id": "bigint",
    "ggpass_id": "string",
    "sent_at": "timestamp_ntz",
    "cb_amount": "bigint",
    "days_played": "int",
    "theo_win": "decimal(18,5)",
    "cash_paid": "decimal(12,2)",
}

# The two offer event feeds consumed by the streaming job that tracks a mailing's cost.
SENDS: Schema = {
    name: BONUS_OFFERS[name]
    for name in ("offer_id", "sent_at", "is_control", "cb_amount")
}
CLAIMS: Schema = {
    name: BONUS_OFFERS[name] for name in ("offer_id", "redeemed_at", "cash_paid")
}

TABLES: Mapping[str, Schema] = {
    "players": PLAYERS,
    "consent": CONSENT,
    "game_limits": GAME_LIMITS,
    "accounts": ACCOUNTS,
    "account_status": ACCOUNT_STATUS,
    "wallets": WALLETS,
    "game_rtp": GAME_RTP,
    "gameplay": GAMEPLAY,
    "weekly_export": WEEKLY_EXPORT,
    "cohort": COHORT,
    "bonus_offers": BONUS_OFFERS,
    "bonus_trials": BONUS_TRIALS,
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise :class:`SchemaError` listing any missing required columns, ignoring the input's case."""
    present = {name.lower() for name in actual_columns}
    missing = [name for name in required_columns if name not in present]
    if missing:
        raise SchemaError(f"{source} lacks the columns: {', '.join(missing)}")


def require_schema(df: DataFrame, schema: Schema, source: str) -> None:
    """Raise :class:`SchemaError` unless ``df`` has the declared columns with compatible types.

    A string ID stored as a number is rejected because its leading zeros are already lost.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    require_columns(actual_types, schema, source)
    type_mismatches = [
        f"{name} is {actual_types[name].simpleString()}, not {sql_type}"
        for name, sql_type in schema.items()
        if not _is_castable(actual_types[name], sql_type)
    ]
    if type_mismatches:
        raise SchemaError(f"in {source}, {'; '.join(type_mismatches)}")


def with_stored_precision(schema: Schema, stored_schema: StructType) -> Schema:
    """Widen ``bet`` to :data:`HIGH_PRECISION_BET_TYPE` if stored with extra decimal places."""
    bet_type = next(
        (field.dataType for field in stored_schema if field.name.lower() == "bet"), None
    )
    is_high_precision = (
        bet_type == DoubleType()
        or isinstance(bet_type, DecimalType)
        and bet_type.scale > _BET_SCALE
    )
    if is_high_precision and schema.get("bet") == GAMEPLAY["bet"]:
        return {**schema, "bet": HIGH_PRECISION_BET_TYPE}
    return schema


def conform_to_schema(df: DataFrame, schema: Schema, source: str) -> DataFrame:
    """Select the declared columns and cast them to their types without altering numeric values.

    Passing the schema to the reader is not enough: Spark fills a missing column with nulls, and a
    null self-exclusion flag would leave the player eligible. Compatible numeric and temporal types
    are cast, but a lossy numeric cast fails the job when the value is read.
    """
    require_schema(df, schema, source)
    for field in df.schema:
        declared_type = schema.get(field.name.lower())
        # Doubles are approximate by definition, so casts to double need no precision check.
        unchecked_types = (None, "double", field.dataType.simpleString())
        if (
            isinstance(field.dataType, NumericType)
            and declared_type not in unchecked_types
        ):
            df = df.withColumn(field.name, _checked_cast(field, declared_type, source))
    return df.selectExpr(
        *[f"CAST({name} AS {sql_type}) AS {name}" for name, sql_type in schema.items()]
    )


def _checked_cast(field: StructField, declared_type: str, source: str) -> Column:
    value = F.col(field.name)
    error_message = F.concat(
        F.lit(f"in {source}, {field.name} does not fit {declared_type}: "), value
    )
    is_lossless = (
        value.try_cast(declared_type).try_cast(field.dataType).eqNullSafe(value)
    )
    return F.when(is_lossless, value).otherwise(F.raise_error(error_message))


def _is_castable(actual_type: DataType, declared_type: str) -> bool:
    if declared_type in ("string", "boolean"):
        return actual_type.simpleString() == declared_type
    if declared_type in ("date", "timestamp_ntz"):
        return isinstance(actual_type, DateType | TimestampType | TimestampNTZType)
    return isinstance(actual_type, NumericType)
