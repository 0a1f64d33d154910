"""Long/short accounts, one per symbol: daily values, their risk, and fills of
a fixed size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions import metrics as m
from barlake.functions.asof import with_latest
from barlake.functions.columns import running, safe_div, series_window

CAPITAL, FEE = 10_000.0, 0.01

#: Shares per order, and money per order.
FIXED_UNITS, FIXED_AMOUNT = 100, 5_000.0


def account_values(fills: DataFrame, bars: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Cash, units and value of each symbol's account after every bar but the
    first, from ``fills`` with the ``cash`` after each."""
    held = F.sum("units").over(running(series_window(["symbol"], ["ts", "seq"])))
    states = (
        fills.withColumn("held", held)
        .groupBy("symbol", "ts")
        .agg(F.max_by(F.struct("cash", "held"), "seq").alias("after"))
        .select("symbol", "ts", "after.cash", "after.held")
    )
    first = F.row_number().over(series_window(["symbol"])) == 1
    days = with_latest(bars.select("symbol", "ts", "close"), states, ["symbol"]).withColumn("first", first)
    cash, units = F.coalesce("latest.cash", F.lit(capital)), F.coalesce("latest.held", F.lit(0))
    return days.filter(~F.col("first")).select(
        "symbol", "ts", cash.alias("cash"), units.cast("long").alias("units"), (cash + units * F.col("close")).alias("value")
    )


def account_risk(values: DataFrame, symbols: DataFrame) -> DataFrame:
    """Annual return and volatility, Sharpe ratio, worst drawdown of wealth and
    Calmar ratio of daily values, one row for each of ``symbols``. The wealth
    is that of one unit and its peak counts from the first return. A figure
    without returns, with a divisor of 0 or with a root of a negative number is
    NULL."""
    w = series_window(["symbol"])
    df = values.withColumn("r", safe_div(F.col("value"), F.lag("value").over(w)) - F.lit(1.0))
    df = df.withColumn("wealth", F.when(F.col("r").isNotNull(), F.product(F.lit(1.0) + F.col("r")).over(running(w))))
    fall = F.least(safe_div(F.col("wealth"), F.max("wealth").over(running(w))) - F.lit(1.0), F.lit(0.0))
    figures = df.withColumn("fall", F.when(F.col("wealth").isNotNull(), fall)).groupBy("symbol").agg(
        F.when(F.product(F.lit(1.0) + F.col("r")) >= 0, m.geometric_annual_return("r")).alias("annual_return"),
        m.annual_volatility("r").alias("annual_vol"),
        F.min("fall").alias("max_drawdown"),
    )
    return symbols.select("symbol").distinct().join(figures, "symbol", "left").select(
        "symbol",
        "annual_return",
        "annual_vol",
        safe_div(F.col("annual_return"), F.col("annual_vol")).alias("sharpe"),
        "max_drawdown",
        safe_div(F.col("annual_return"), -F.col("max_drawdown")).alias("calmar"),
    )


def fixed_size_fills(orders: DataFrame, fee: float = FEE) -> DataFrame:
    """Fills of reversal orders (``symbol``, ``ts``, ``side``, ``price``) that
    open a fixed size each: ``sizing`` 'units' 100 shares, 'amount' as many
    whole shares as 5,000 buys. What the order before opened is closed first
    (``seq`` 0); ``flow`` is the money that each fill brings. No fill depends on
    the cash of another, so every one follows from its order and the last."""
    sizes = {"units": F.lit(FIXED_UNITS), "amount": F.floor(F.lit(FIXED_AMOUNT) / F.col("price"))}
    size = F.explode(F.array(*[F.struct(F.lit(k).alias("sizing"), v.cast("long").alias("size")) for k, v in sizes.items()]))
    sized = orders.select("*", size.alias("s")).select("symbol", "s.sizing", "ts", "price", (F.col("side") * F.col("s.size")).alias("opens"))
    before = F.lag("opens").over(series_window(["symbol", "sizing"]))
    moves = F.array(
        F.struct(F.lit(0).alias("seq"), (-before).alias("units")), F.struct(F.lit(1).alias("seq"), F.col("opens").alias("units"))
    )
    fills = sized.withColumn("moves", moves).select("symbol", "sizing", "ts", F.explode("moves").alias("m"), "price")
    fills = fills.select("symbol", "sizing", "ts", "m.seq", "m.units", "price").filter(F.col("units").isNotNull())
    return fills.withColumn("flow", _flow(F.col("units") * F.col("price"), fee))


def _flow(money: Column, fee: float) -> Column:
    return -money - F.abs(money) * F.lit(fee)


def fixed_size_result(fills: DataFrame, bars: DataFrame, capital: float = CAPITAL) -> DataFrame:
    """Final capital, return in percent and trades per symbol and sizing, after
    what is still open is sold or bought back at the last close without a fee.
    Every fill and the close-out count as a trade, also of 0 shares."""
    last = bars.groupBy("symbol").agg(F.max_by("close", "ts").alias("last_close"))
    accounts = last.select("*", F.explode(F.array(F.lit("units"), F.lit("amount"))).alias("sizing"))
    totals = fills.groupBy("symbol", "sizing").agg(
        F.sum("flow").alias("flow"), F.sum("units").alias("open_units"), F.count("*").alias("n")
    )
    zero = F.lit(0)
    final = F.lit(capital) + F.coalesce("flow", zero) + F.coalesce("open_units", zero) * F.col("last_close")
    return accounts.join(totals, ["symbol", "sizing"], "left").select(
        "symbol",
        "sizing",
        final.alias("final_capital"),
        (F.lit(100.0) * (final - F.lit(capital)) / F.lit(capital)).alias("return_pct"),
        (F.coalesce("n", zero) + 1).cast("long").alias("trades"),
    )
