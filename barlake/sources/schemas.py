"""Explicit schemas for the stored market tables.

Reading with a declared schema keeps types stable across files and lets the
scan prune columns and push filters without sampling the data first.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TICKS = _schema(
    ("tick_id", LongType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("price", DoubleType()),
    ("size", LongType()),
    ("venue", StringType()),
    ("received_at", TimestampType()),
)

DAILY_BARS = _schema(
    ("symbol", StringType()),
    ("ts", DateType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("adj_close", DoubleType()),
    ("volume", LongType()),
)

INDEX_LEVELS = _schema(
    ("index_code", StringType()),
    ("ts", DateType()),
    ("open", DoubleType()),
    ("close", DoubleType()),
)

SECURITY_MASTER = _schema(
    ("symbol", StringType()),
    ("name", StringType()),
    ("sector", StringType()),
    ("asset_class", StringType()),
    ("quote_currency", StringType()),
    ("listed_on", DateType()),
    ("delisted_on", DateType()),
)

PORTFOLIO_MEMBERS = _schema(
    ("portfolio_id", StringType()),
    ("symbol", StringType()),
    ("weight", DoubleType()),
    ("added_on", DateType()),
)

SECTOR_LIMITS = _schema(
    ("scenario", StringType()),
    ("sector", StringType()),
    ("lower", DoubleType()),
    ("upper", DoubleType()),
)

PARAM_GRID = _schema(
    ("param_id", IntegerType()),
    ("short", IntegerType()),
    ("long", IntegerType()),
    ("short_prev", IntegerType()),
    ("long_prev", IntegerType()),
    ("short_curr", IntegerType()),
    ("long_curr", IntegerType()),
)

CANDLE_PAYLOADS = _schema(
    ("payload_id", LongType()),
    ("instrument", StringType()),
    ("granularity", StringType()),
    ("fetched_at", TimestampType()),
    ("body", StringType()),
)

ACCOUNT_SNAPSHOTS = _schema(
    ("snapshot_id", LongType()),
    ("account_id", StringType()),
    ("polled_at", TimestampType()),
    ("body", StringType()),
)

ORDER_FILLS = _schema(
    ("fill_id", LongType()),
    ("account_id", StringType()),
    ("symbol", StringType()),
    ("ts", TimestampType()),
    ("seq", IntegerType()),
    ("units", LongType()),
    ("price", DoubleType()),
)

TABLES = {
    "ticks": TICKS,
    "daily_bars": DAILY_BARS,
    "index_levels": INDEX_LEVELS,
    "security_master": SECURITY_MASTER,
    "portfolio_members": PORTFOLIO_MEMBERS,
    "sector_limits": SECTOR_LIMITS,
    "param_grid": PARAM_GRID,
    "candle_payloads": CANDLE_PAYLOADS,
    "account_snapshots": ACCOUNT_SNAPSHOTS,
    "order_fills": ORDER_FILLS,
}

# Nested JSON bodies returned by the broker, typed as the library reads them.
# Prices and balances arrive as decimal text and are cast after parsing.
CANDLE_BODY = StructType(
    [
        StructField("instrument", StringType()),
        StructField("granularity", StringType()),
        StructField("errorMessage", StringType()),
        StructField(
            "candles",
            ArrayType(
                StructType(
                    [
                        StructField("complete", BooleanType()),
                        StructField("volume", LongType()),
                        StructField("time", StringType()),
                        StructField(
                            "mid",
                            StructType(
                                [
                                    StructField("o", StringType()),
                                    StructField("h", StringType()),
                                    StructField("l", StringType()),
                                    StructField("c", StringType()),
                                ]
                            ),
                        ),
                    ]
                )
            ),
        ),
    ]
)


_SIDE = StructType(
    [
        StructField("units", StringType()),
        StructField("averagePrice", StringType()),
    ]
)

ACCOUNT_BODY = StructType(
    [
        StructField("errorMessage", StringType()),
        StructField(
            "account",
            StructType(
                [
                    StructField("id", StringType()),
                    StructField("currency", StringType()),
                    StructField("balance", StringType()),
                    StructField("NAV", StringType()),
                    StructField("unrealizedPL", StringType()),
                    StructField("openPositionCount", IntegerType()),
                    StructField(
                        "positions",
                        ArrayType(
                            StructType(
                                [
                                    StructField("instrument", StringType()),
                                    StructField("long", _SIDE),
                                    StructField("short", _SIDE),
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
    ]
)
