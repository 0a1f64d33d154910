"""Exponential recurrences as native window sums.

Indicators such as EMA, MACD, RSI and Wilder's ADX follow the linear
recurrence ``y_t = beta * y_{t-1} + c_t * x_t``, so

    y_t = sum_{j <= t} c_j * beta^(t - j) * x_j.

Computing that sum with a running window needs ``beta^-j`` weights, which
overflow on long series. Rows are therefore cut into blocks of ``L`` rows,
where ``beta^L`` is below double precision. Inside a block the weights are
``beta^-(pos)``, bounded by ``beta^-L``; earlier blocks enter with their
totals, scaled by ``beta^L`` for each block in between. As many totals are
carried as can still be told from 0 in a double, since in a long flat stretch
the oldest rows are all that a result consists of. Every step is a native
window function, so a series of any length streams through sorted windows
that spill to disk instead of being loaded into one task's memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.columns import Keys

# Weight of a row one block later.
_DECAY_LIMIT = 1e-18
# Natural logarithm below which a double is 0.
_ZERO_LOG = -746.0
# Largest scale factor allowed inside a block; far below the double overflow.
_MAX_SCALE_LOG = 650.0


@dataclass(frozen=True)
class Recurrence:
    """``out_t = sum_{j<=t} weight_j * beta^(t-j) * value_j`` per series."""

    out: str
    value: Column
    weight: Column
    beta: float


def ema_weight(alpha: float, index: Column) -> Column:
    """Weights of a pandas-style EMA without adjustment: the first row seeds
    the average with weight 1, later rows enter with ``alpha``."""
    return F.when(index == 0, F.lit(1.0)).otherwise(F.lit(alpha))


def _block_length(betas: list[float]) -> int:
    need = max(math.log(_DECAY_LIMIT) / math.log(b) for b in betas)
    return max(1, int(math.ceil(need)))


def _groups(specs: list[Recurrence]) -> list[list[Recurrence]]:
    """Specs sharing one block length, so each group is one pair of windows."""
    groups: list[list[Recurrence]] = []
    for spec in sorted(specs, key=lambda s: s.beta):
        for group in groups:
            betas = [g.beta for g in group] + [spec.beta]
            length = _block_length(betas)
            if length * -math.log(min(betas)) <= _MAX_SCALE_LOG:
                group.append(spec)
                break
        else:
            groups.append([spec])
    return groups


def _carry(totals: Column, name: str, block: Column, decay: float) -> Column:
    """What earlier blocks add at the start of ``block``."""
    return F.aggregate(totals, F.lit(0.0), lambda sum_, t: sum_ + t[name] * F.pow(F.lit(decay), block - t["blk"]))


def linear_scans(df: DataFrame, specs: list[Recurrence], keys: Keys, index: str) -> DataFrame:
    """Add each recurrence in ``specs`` as a column.

    ``index`` is the zero-based row position within the series (see
    ``columns.row_index``); ``keys`` identify a series.
    """
    for spec in specs:
        if not 0.0 < spec.beta < 1.0:
            raise ValueError(f"decay factor must lie in (0, 1), got {spec.beta}")
    for n, group in enumerate(_groups(specs)):
        length = _block_length([g.beta for g in group])
        blk, pos = f"__blk{n}", f"__pos{n}"
        block = F.floor(F.col(index) / length)
        df = df.withColumns({blk: block, pos: F.col(index) - block * length})
        in_block = (
            Window.partitionBy(*keys, blk)
            .orderBy(index)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        # the frame is the same for all rows of a block, so it is summed up once a block
        carried = math.ceil(_ZERO_LOG / (length * math.log(max(g.beta for g in group))))
        before = Window.partitionBy(*keys).orderBy(blk).rangeBetween(-carried, -1)
        # each stage adds all of the group's columns at once (one analysis)
        df = df.withColumns({
            f"__s_{spec.out}": F.sum(spec.weight * spec.value * F.pow(F.lit(spec.beta), -F.col(pos))).over(in_block)
            for spec in group
        })
        totals = F.struct(F.col(blk).alias("blk"), *[F.col(f"__s_{g.out}").alias(f"s{i}") for i, g in enumerate(group)])
        df = df.withColumn(f"__t{n}", F.collect_list(F.when(F.col(pos) == length - 1, totals)).over(before))
        df = df.withColumns({
            spec.out: F.pow(F.lit(spec.beta), F.col(pos))
            * (_carry(F.col(f"__t{n}"), f"s{i}", F.col(blk), spec.beta**length) + F.col(f"__s_{spec.out}"))
            for i, spec in enumerate(group)
        })
        df = df.drop(blk, pos, f"__t{n}", *[f"__s_{spec.out}" for spec in group])
    return df
