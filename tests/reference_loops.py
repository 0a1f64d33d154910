"""Plain sequential versions of the recurrences, used as brute-force checks."""

from __future__ import annotations

import math


def ema(xs, span, hide=False):
    a = 2.0 / (span + 1.0)
    out, e = [], None
    for i, x in enumerate(xs):
        e = x if i == 0 else a * x + (1 - a) * e
        out.append(None if hide and i < span - 1 else e)
    return out


def macd(xs, fast, slow, signal):
    line = [f - s for f, s in zip(ema(xs, fast), ema(xs, slow))]
    sig = ema(line, signal)
    return line, sig, [a - b for a, b in zip(line, sig)]


def rsi(xs, n):
    out, g, lo = [], 0.0, 0.0
    for i, x in enumerate(xs):
        ch = 0.0 if i == 0 else x - xs[i - 1]
        gain, loss = max(ch, 0.0), max(-ch, 0.0)
        if i == 0:
            g, lo = gain, loss
        else:
            g = gain / n + (1 - 1 / n) * g
            lo = loss / n + (1 - 1 / n) * lo
        if i < n - 1:
            out.append(None)
        else:
            out.append(100.0 if lo == 0 else 100 - 100 / (1 + g / lo))
    return out


def adx(highs, lows, closes, n):
    size = len(closes)
    tr, pdm, mdm = [0.0] * size, [0.0] * size, [0.0] * size
    for i in range(1, size):
        tr[i] = max(highs[i], closes[i - 1]) - min(lows[i], closes[i - 1])
        up, down = highs[i] - highs[i - 1], lows[i - 1] - lows[i]
        pdm[i] = up if (up > down and up > 0) else 0.0
        mdm[i] = down if (down > up and down > 0) else 0.0
    out = [0.0] * size
    s = None
    dxs = {}
    for i in range(n, size):
        if i == n:
            s = [sum(v[1:n + 1]) for v in (tr, pdm, mdm)]
        else:
            s = [prev - prev / n + v[i] for prev, v in zip(s, (tr, pdm, mdm))]
        pdi = 100 * s[1] / s[0] if s[0] else 0.0
        mdi = 100 * s[2] / s[0] if s[0] else 0.0
        dxs[i] = 100 * abs(pdi - mdi) / (pdi + mdi) if (pdi + mdi) else 0.0
    a = None
    for i in range(2 * n - 1, size):
        if i == 2 * n - 1:
            a = sum(dxs[j] for j in range(n, 2 * n)) / n
        else:
            a = ((n - 1) * a + dxs[i]) / n
        out[i] = a
    return out


def close_enough(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
