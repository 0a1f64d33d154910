"""Technical indicators per series, ordered by time; windows count rows.

Moving windows (SMA, extrema, stochastic, offset means, 30-bar buffers) are
plain frame aggregates. Exponential indicators (EMA, MACD, RSI, ADX) use the
blocked closed form in ``barlake.functions.scan``. All of it is native Spark,
planned on one hash exchange by series key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.columns import Keys, row_index, safe_div, series_window, trailing
from barlake.functions.scan import Recurrence, ema_weight, linear_scans

SYMBOL = ("symbol",)
INDEX = "__rn"


def with_index(df: DataFrame, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Add the zero-based row position within each series, once."""
    if INDEX in df.columns:
        return df
    return df.withColumn(INDEX, row_index(keys, ts))


def sma(df: DataFrame, col: str, n: int, out: str | None = None, keys: Keys = SYMBOL,
        ts: str = "ts") -> DataFrame:
    """Trailing mean of ``n`` rows, NULL until ``n`` values exist."""
    w = trailing(series_window(keys, ts), n)
    return df.withColumn(out or f"sma_{n}", F.when(F.count(col).over(w) == n, F.avg(col).over(w)))


def rolling_extrema(df: DataFrame, col: str, n: int, keys: Keys = SYMBOL, ts: str = "ts",
                    out_max: str | None = None, out_min: str | None = None) -> DataFrame:
    """Trailing maximum and minimum over a full window of ``n`` rows."""
    w = trailing(series_window(keys, ts), n)
    full = F.count(col).over(w) == n
    return df.withColumn(out_max or f"max_{n}", F.when(full, F.max(col).over(w))).withColumn(
        out_min or f"min_{n}", F.when(full, F.min(col).over(w))
    )


def stochastic(df: DataFrame, k: int = 21, d: int = 5, col: str = "close", keys: Keys = SYMBOL,
               ts: str = "ts", k_out: str = "k", d_out: str = "d") -> DataFrame:
    """%K over closes: ``100 (x - min) / (max - min)`` over ``k`` rows (NULL
    when flat or short), and %D as the ``d``-row mean of complete %K."""
    w = series_window(keys, ts)
    wk = trailing(w, k)
    hi, lo = F.max(col).over(wk), F.min(col).over(wk)
    full = F.count(col).over(wk) == k
    df = df.withColumn(
        k_out, F.when(full & (hi != lo), F.lit(100.0) * (F.col(col) - lo) / (hi - lo))
    )
    wd = trailing(w, d)
    return df.withColumn(d_out, F.when(F.count(k_out).over(wd) == d, F.avg(k_out).over(wd)))


def _alpha(span: int) -> float:
    return 2.0 / (span + 1.0)


def _ema_recurrence(out: str, value: Column, alpha: float) -> Recurrence:
    return Recurrence(out, value, ema_weight(alpha, F.col(INDEX)), 1.0 - alpha)


def emas(df: DataFrame, specs: dict[str, tuple[str, int]], keys: Keys = SYMBOL, ts: str = "ts",
         hide_warmup: bool = False, keep_gaps: bool = False) -> DataFrame:
    """EMAs ``{out: (column, span)}``: first value seeds, then
    ``e = a x + (1 - a) e_prev`` with ``a = 2 / (span + 1)``. With
    ``hide_warmup`` the first ``span - 1`` values are NULL (still used)."""
    df = with_index(df, keys, ts)
    w = series_window(keys, ts)
    # the distance e - x follows d = (1 - a) (d_prev - change of x): the level of
    # x cancels, so a flat stretch leaves no rounding noise in differences of EMAs
    recs = {
        out: Recurrence(
            f"__gap_{out}",
            F.coalesce(F.lag(col).over(w) - F.col(col), F.lit(0.0)) * (1.0 - _alpha(span)),
            F.lit(1.0),
            1.0 - _alpha(span),
        )
        for out, (col, span) in specs.items()
        if span > 1
    }
    steps = {f"__step_{out}": r.value for out, r in recs.items()}
    if recs:
        df = df.withColumns(steps)
        df = linear_scans(df, [replace(r, value=F.col(f"__step_{out}")) for out, r in recs.items()], keys, INDEX)
    df = df.withColumns({
        out: F.col(col) + F.col(f"__gap_{out}") if out in recs else F.col(col) for out, (col, _) in specs.items()
    })
    if not keep_gaps:
        df = df.drop(*[f"__gap_{out}" for out in recs])
    df = df.drop(*steps)
    if hide_warmup:
        for out, (_, span) in specs.items():
            df = df.withColumn(out, F.when(F.col(INDEX) >= span - 1, F.col(out)))
    return df


def macd(df: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9, col: str = "close",
         keys: Keys = SYMBOL, ts: str = "ts", names: Sequence[str] = ("macd", "signal", "hist")) -> DataFrame:
    """MACD line (fast EMA - slow EMA), its signal EMA and the histogram,
    with no warm-up mask."""
    line, sig, hist = names
    df = emas(df, {"f": (col, fast), "s": (col, slow)}, keys, ts, keep_gaps=True)
    df = df.withColumn(line, F.col("__gap_f") - F.col("__gap_s")).drop("f", "s", "__gap_f", "__gap_s")
    df = emas(df, {sig: (line, signal)}, keys, ts, keep_gaps=True)
    return df.withColumn(hist, -F.col(f"__gap_{sig}")).drop(f"__gap_{sig}")


def rsi(df: DataFrame, n: int = 14, col: str = "close", keys: Keys = SYMBOL, ts: str = "ts",
        out: str = "rsi") -> DataFrame:
    """Relative strength index with gains and losses smoothed at ``1/n``,
    both seeded at 0 on the first row; 100 when the smoothed loss is 0;
    NULL on the first ``n - 1`` rows."""
    df = with_index(df, keys, ts)
    w = series_window(keys, ts)
    change = F.col(col) - F.lag(col).over(w)
    df = df.withColumn("__gain", F.greatest(change, F.lit(0.0))).withColumn(
        "__loss", F.greatest(-change, F.lit(0.0))
    )
    a = 1.0 / n
    df = linear_scans(
        df,
        [_ema_recurrence("__avg_gain", F.col("__gain"), a), _ema_recurrence("__avg_loss", F.col("__loss"), a)],
        keys,
        INDEX,
    )
    value = F.when(F.col("__avg_loss") == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("__avg_gain") / F.col("__avg_loss"))
    )
    return df.withColumn(out, F.when(F.col(INDEX) >= n - 1, value)).drop(
        "__gain", "__loss", "__avg_gain", "__avg_loss"
    )


def adx(df: DataFrame, n: int = 5, keys: Keys = SYMBOL, ts: str = "ts", out: str = "adx") -> DataFrame:
    """Wilder's average directional index from high, low and close.

    True range and directional movements are smoothed with Wilder sums seeded
    at row ``n`` by the plain sum of rows 1..n; DX follows from the
    directional indices; the first ADX, at row ``2n - 1``, is the mean of the
    first ``n`` DX values, then ``adx = ((n - 1) adx_prev + dx) / n``. ADX is
    0 before row ``2n - 1``.
    """
    df = with_index(df, keys, ts)
    w = series_window(keys, ts)
    pc, ph, pl = F.lag("close").over(w), F.lag("high").over(w), F.lag("low").over(w)
    df = (
        df.withColumn("__tr", F.greatest("high", pc) - F.least("low", pc))
        .withColumn("__up", F.col("high") - ph)
        .withColumn("__down", pl - F.col("low"))
    )
    df = df.withColumn(
        "__pdm",
        F.when((F.col("__up") > F.col("__down")) & (F.col("__up") > 0), F.col("__up")).otherwise(0.0),
    ).withColumn(
        "__mdm",
        F.when((F.col("__down") > F.col("__up")) & (F.col("__down") > 0), F.col("__down")).otherwise(0.0),
    )
    beta = 1.0 - 1.0 / n
    i = F.col(INDEX).cast("double")
    seed = F.when(i == 0, F.lit(0.0)).when(i <= n, F.pow(F.lit(beta), i - n)).otherwise(F.lit(1.0))
    df = linear_scans(
        df,
        [Recurrence(f"__s{c}", F.coalesce(F.col(f"__{c}"), F.lit(0.0)), seed, beta) for c in ("tr", "pdm", "mdm")],
        keys,
        INDEX,
    )
    pdi = F.coalesce(safe_div(F.lit(100.0) * F.col("__spdm"), F.col("__str")), F.lit(0.0))
    mdi = F.coalesce(safe_div(F.lit(100.0) * F.col("__smdm"), F.col("__str")), F.lit(0.0))
    dx = F.coalesce(safe_div(F.lit(100.0) * F.abs(pdi - mdi), pdi + mdi), F.lit(0.0))
    df = df.withColumn("__dx", F.when(i >= n, dx))
    first = 2 * n - 1
    weight = (
        F.when(i < n, F.lit(0.0))
        .when(i <= first, F.lit(1.0 / n) * F.pow(F.lit(beta), i - first))
        .otherwise(F.lit(1.0 / n))
    )
    df = linear_scans(df, [Recurrence("__adx_raw", F.coalesce(F.col("__dx"), F.lit(0.0)), weight, beta)], keys, INDEX)
    return df.withColumn(out, F.when(i >= first, F.col("__adx_raw")).otherwise(F.lit(0.0))).drop(
        "__tr", "__up", "__down", "__pdm", "__mdm", "__str", "__spdm", "__smdm", "__dx", "__adx_raw"
    )


def offset_mean_column(window: int, offset: int) -> str:
    return f"__om_{window}_{offset}"


def offset_means(df: DataFrame, frames: Iterable[tuple[int, int]], col: str = "close",
                 buffer: int = 30, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """For each ``(window, offset)``, the mean of buffer positions
    ``[offset, offset + window)`` of the trailing ``buffer`` values (position
    0 oldest), cut at the buffer's end; NULL until the buffer is full."""
    df = with_index(df, keys, ts)
    w = series_window(keys, ts)
    full = F.col(INDEX) >= buffer - 1
    for window, offset in sorted(set(frames)):
        start = offset - (buffer - 1)
        end = min(0, offset + window - buffer)
        if start > end:
            value = F.lit(None).cast("double")
        else:
            value = F.avg(col).over(w.rowsBetween(start, end))
        df = df.withColumn(offset_mean_column(window, offset), F.when(full, value))
    return df


def _ema_weights(size: int, span: int) -> np.ndarray:
    """Row t of the result holds the weights that an EMA restarted at
    position 0 gives each position of the buffer at position t."""
    a = _alpha(span)
    out = np.zeros((size, size))
    out[0, 0] = 1.0
    for t in range(1, size):
        out[t] = (1.0 - a) * out[t - 1]
        out[t, t] += a
    return out


def _dot(weights: np.ndarray, cols: list[Column]) -> Column:
    terms = [F.lit(float(wt)) * c for wt, c in zip(weights, cols) if wt != 0.0]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def dot_values(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The same weighted sum as the column form, in the same order, of the rows
    of ``values`` (so streamed and batch results agree to the last bit)."""
    total = None
    for wt, x in zip(weights, values):
        if wt != 0.0:
            term = float(wt) * x
            total = term if total is None else total + term
    return total


def buffer_weights(size: int = 30, fast: int = 5, slow: int = 21,
                   macd_spans: tuple[int, int, int] = (12, 26, 9), rsi_n: int = 14) -> dict[str, np.ndarray]:
    """Weights over buffer positions (0 oldest) for each buffered indicator.
    ``rsi`` weights apply to the buffer's gains and losses."""
    last, prev = size - 1, size - 2

    def mean_ending(pos: int, n: int) -> np.ndarray:
        return np.array([1.0 / n if pos - n < i <= pos else 0.0 for i in range(size)])

    f, s, g = macd_spans
    line = _ema_weights(size, f) - _ema_weights(size, s)
    signal = _ema_weights(size, g) @ line
    a = 1.0 / rsi_n
    return {
        "sma_fast_prev": mean_ending(prev, fast),
        "sma_fast": mean_ending(last, fast),
        "sma_slow_prev": mean_ending(prev, slow),
        "sma_slow": mean_ending(last, slow),
        "macd_prev": line[prev],
        "macd": line[last],
        "signal_prev": signal[prev],
        "signal": signal[last],
        "rsi": np.array([a * (1.0 - a) ** (last - i) if i >= 1 else 0.0 for i in range(size)]),
    }


BUFFER_OUTPUTS = ["sma_fast_prev", "sma_fast", "sma_slow_prev", "sma_slow",
                  "macd_prev", "macd", "signal_prev", "signal", "rsi"]


def buffer_values(values: np.ndarray, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Buffered indicators of every full buffer in a series of floats, one value
    for each position from the first that ends a full buffer."""
    size = len(weights["rsi"])
    buffers = np.lib.stride_tricks.sliding_window_view(values, size).T
    out = {k: dot_values(weights[k], buffers) for k in BUFFER_OUTPUTS[:-1]}
    changes = np.diff(buffers, axis=0, prepend=buffers[:1])
    g, lo = (dot_values(weights["rsi"], np.maximum(c, 0.0)) for c in (changes, -changes))
    with np.errstate(divide="ignore", invalid="ignore"):
        out["rsi"] = np.where(lo == 0, 100.0, 100.0 - 100.0 / (1.0 + g / lo))
    return out


def buffered_indicators(df: DataFrame, col: str = "close", size: int = 30, fast: int = 5,
                        slow: int = 21, macd_spans: tuple[int, int, int] = (12, 26, 9),
                        rsi_n: int = 14, keys: Keys = SYMBOL, ts: str = "ts") -> DataFrame:
    """Indicators recomputed on each trailing buffer of ``size`` values, as a
    live trader holding only that buffer sees them.

    Every output is a fixed linear combination of buffer values (MACD and its
    signal restart at the buffer's first value), except RSI, which combines
    fixed weights of the buffer's gains and losses. The weights are computed
    once on the driver from the spans; rows keep only full buffers.
    """
    df = with_index(df, keys, ts)
    w = series_window(keys, ts)
    # b[i]: buffer position i (0 oldest, size - 1 current)
    names = [f"__b{i}" for i in range(size)]
    df = df.select("*", *[F.lag(col, size - 1 - i).over(w).alias(n) for i, n in enumerate(names)])
    cols = [F.col(n) for n in names]
    weights = buffer_weights(size, fast, slow, macd_spans, rsi_n)
    changes = [None] + [cols[i] - cols[i - 1] for i in range(1, size)]
    gains = [F.lit(0.0)] + [F.greatest(c, F.lit(0.0)) for c in changes[1:]]
    losses = [F.lit(0.0)] + [F.greatest(-c, F.lit(0.0)) for c in changes[1:]]
    avg_gain, avg_loss = _dot(weights["rsi"], gains), _dot(weights["rsi"], losses)
    rsi_value = F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)
    )
    return df.filter(F.col(INDEX) >= size - 1).select(
        *[c for c in df.columns if not c.startswith("__b")],
        *[_dot(weights[k], cols).alias(k) for k in BUFFER_OUTPUTS[:-1]],
        rsi_value.alias("rsi"),
    )
