"""Broker payloads: candle pages, account polls and their positions.

Bodies are JSON text. They are parsed with declared schemas (``from_json``),
exploded into rows and cast; unusable bodies are reported, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.sources.schemas import ACCOUNT_BODY, CANDLE_BODY

CANDLE_COLUMNS = ["instrument", "ts", "open", "high", "low", "close", "volume"]


def candle_rows(payloads: DataFrame) -> DataFrame:
    """Every complete candle of every page, with the page's fetch time and id.

    Invalid JSON, error bodies and pages without a candle list give nothing.
    """
    doc = F.from_json("body", CANDLE_BODY)
    return (
        payloads.select(
            "payload_id",
            "fetched_at",
            F.coalesce(doc["instrument"], F.col("instrument")).alias("instrument"),
            F.explode(doc["candles"]).alias("c"),
        )
        .filter(F.col("c.complete") == F.lit(True))
        .select(
            "payload_id",
            "fetched_at",
            "instrument",
            F.col("c.time").try_cast("timestamp").alias("ts"),
            F.col("c.mid.o").try_cast("double").alias("open"),
            F.col("c.mid.h").try_cast("double").alias("high"),
            F.col("c.mid.l").try_cast("double").alias("low"),
            F.col("c.mid.c").try_cast("double").alias("close"),
            F.col("c.volume").alias("volume"),
        )
        .filter(F.col("ts").isNotNull())
    )


def latest_candles(rows: DataFrame) -> DataFrame:
    """One candle per (instrument, minute): the copy from the latest fetch,
    ties to the larger payload id. Overlapping pages make at most a few
    copies per key, and the choice is a partial aggregate (no sort)."""
    latest = F.max_by(
        F.struct(*[c for c in CANDLE_COLUMNS if c not in ("instrument", "ts")]),
        F.struct("fetched_at", "payload_id"),
    )
    return (
        rows.groupBy("instrument", "ts")
        .agg(latest.alias("c"))
        .select("instrument", "ts", "c.open", "c.high", "c.low", "c.close", "c.volume")
    )


def parse_candles(payloads: DataFrame) -> DataFrame:
    """Typed one-minute bars from raw candle pages."""
    return latest_candles(candle_rows(payloads))


def candle_errors(payloads: DataFrame) -> DataFrame:
    """Pages that cannot be used: missing body, invalid JSON or broker error."""
    parsed = F.try_parse_json("body")
    message = F.try_variant_get(parsed, "$.errorMessage", "string")
    kind = (
        F.when(F.col("body").isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid_json"))
        .when(
            (F.schema_of_variant(parsed).startswith("OBJECT"))
            & F.try_variant_get(parsed, "$.errorMessage", "variant").isNotNull(),
            F.lit("broker_error"),
        )
    )
    return (
        payloads.select(
            "payload_id",
            "instrument",
            "fetched_at",
            kind.alias("kind"),
            F.when(kind == "broker_error", message).alias("message"),
        )
        .filter(F.col("kind").isNotNull())
    )


def _accounts(snapshots: DataFrame) -> DataFrame:
    doc = F.from_json("body", ACCOUNT_BODY)
    return snapshots.select(
        "snapshot_id", "account_id", "polled_at", doc["account"].alias("a")
    ).filter(F.col("a").isNotNull())


def parse_account_snapshots(snapshots: DataFrame) -> DataFrame:
    """Balance, NAV, unrealised P&L and NAV minus balance per poll.

    The broker's field pair NAV/balance differ by unrealised P&L; the
    difference is kept under its plain name, ``nav_minus_balance``.
    """
    return _accounts(snapshots).select(
        "snapshot_id",
        "account_id",
        "polled_at",
        F.col("a.balance").try_cast("double").alias("balance"),
        F.col("a.NAV").try_cast("double").alias("nav"),
        F.col("a.unrealizedPL").try_cast("double").alias("unrealized_pl"),
        (F.col("a.NAV").try_cast("double") - F.col("a.balance").try_cast("double")).alias(
            "nav_minus_balance"
        ),
        F.col("a.openPositionCount").alias("open_positions"),
    )


def _units(c: str):
    return F.col(c).try_cast("double").cast("long")


def parse_positions(snapshots: DataFrame) -> DataFrame:
    """One row per poll and instrument with both sides of the position."""
    return (
        _accounts(snapshots)
        .select("snapshot_id", "account_id", "polled_at", F.explode("a.positions").alias("p"))
        .select(
            "snapshot_id",
            "account_id",
            "polled_at",
            F.col("p.instrument").alias("instrument"),
            _units("p.long.units").alias("long_units"),
            F.col("p.long.averagePrice").try_cast("double").alias("long_avg_price"),
            _units("p.short.units").alias("short_units"),
            F.col("p.short.averagePrice").try_cast("double").alias("short_avg_price"),
        )
        .withColumn(
            "net_units",
            F.coalesce(F.col("long_units"), F.lit(0)) + F.coalesce(F.col("short_units"), F.lit(0)),
        )
    )


def _open_positions() -> Column:
    """The non-flat positions of a poll as an array of (instrument, net_units)."""
    def net(p):
        longs = F.coalesce(p["long"]["units"].try_cast("double").cast("long"), F.lit(0))
        shorts = F.coalesce(p["short"]["units"].try_cast("double").cast("long"), F.lit(0))
        return F.struct(p["instrument"].alias("instrument"), (longs + shorts).alias("net_units"))

    return F.filter(F.transform(F.col("a.positions"), net), lambda x: x["net_units"] != 0)


def account_rows(snapshots: DataFrame) -> DataFrame:
    """One row per usable poll: balance and the non-flat positions as an
    array of (instrument, net_units), from a single parse of the body."""
    return _accounts(snapshots).select(
        "snapshot_id", "account_id", "polled_at",
        F.col("a.balance").try_cast("double").alias("balance"),
        _open_positions().alias("positions"),
    )


def account_board_rows(snapshots: DataFrame) -> DataFrame:
    """One row per usable poll with what an account board shows: balance,
    unrealised profit, NAV less balance and the instruments held, in order."""
    balance, nav = F.col("a.balance").try_cast("double"), F.col("a.NAV").try_cast("double")
    held = F.array_sort(F.array_distinct(F.transform(_open_positions(), lambda p: p["instrument"])))
    return _accounts(snapshots).select(
        "snapshot_id",
        "account_id",
        "polled_at",
        balance.alias("balance"),
        F.col("a.unrealizedPL").try_cast("double").alias("unrealized_pl"),
        (nav - balance).alias("nav_minus_balance"),
        F.coalesce(held, F.array().cast("array<string>")).alias("held"),
    )
