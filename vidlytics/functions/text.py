"""Text helpers: Jaro-Winkler similarity (vectorized over Arrow batches) and export cleaning."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from vidlytics.functions.core import ColumnLike, col


def jaro_winkler(a: str | None, b: str | None, prefix_scale: float = 0.1, boost_threshold: float = 0.7) -> float | None:
    """Jaro-Winkler similarity over the UTF-8 bytes of two strings, case-sensitive.

    Match window ``max(len) // 2 - 1``; Jaro from matches and half the
    transpositions; a prefix bonus of ``prefix_scale`` per common leading byte
    (up to 4) applies only when the Jaro value exceeds ``boost_threshold``.
    Two empty strings score 0.
    """
    if a is None or b is None:
        return None
    s, t = a.encode("utf-8"), b.encode("utf-8")
    ls, lt = len(s), len(t)
    if ls == 0 or lt == 0:
        return 0.0
    window = max(0, max(ls, lt) // 2 - 1)
    s_match = [False] * ls
    t_match = [False] * lt
    matches = 0
    for i in range(ls):
        lo, hi = max(0, i - window), min(lt, i + window + 1)
        for j in range(lo, hi):
            if not t_match[j] and s[i] == t[j]:
                s_match[i] = t_match[j] = True
                matches += 1
                break
    if matches == 0:
        return 0.0
    transpositions = 0
    j = 0
    for i in range(ls):
        if s_match[i]:
            while not t_match[j]:
                j += 1
            if s[i] != t[j]:
                transpositions += 1
            j += 1
    m = float(matches)
    jaro = (m / ls + m / lt + (m - transpositions / 2.0) / m) / 3.0
    if jaro <= boost_threshold:
        return jaro
    prefix = 0
    for x, y in zip(s[:4], t[:4]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * prefix_scale * (1.0 - jaro)


def jaro_winkler_col(term: str, c: ColumnLike) -> Column:
    """Similarity of a fixed ``term`` to each value of a string column (Arrow-batched pandas UDF)."""

    # Ship this module's code with the function so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @pandas_udf("double")
    def score(values: pd.Series) -> pd.Series:
        return values.map(lambda v: jaro_winkler(term, v) if v is not None else None).astype("float64")

    return score(col(c))


def jaro_winkler_bound(term: str, c: ColumnLike) -> Column:
    """A score that :func:`jaro_winkler` of ``term`` and the column never exceeds, from byte counts alone.

    Two texts match in no more bytes than they share, whatever the order.
    """
    wanted = term.encode("utf-8").decode("latin-1")  # one character for each byte, as below
    held = F.decode(F.encode(col(c), "UTF-8"), "ISO-8859-1")
    shared = F.lit(0)
    for byte in sorted(set(wanted)):
        found = F.length(held) - F.length(F.replace(held, F.lit(byte), F.lit("")))
        shared = shared + F.least(F.lit(wanted.count(byte)), found)
    prefix = F.lit(0)
    for n in range(1, min(4, len(wanted)) + 1):
        prefix = prefix + held.startswith(wanted[:n]).cast("int")
    parts = F.try_divide(shared, F.lit(len(wanted))) + F.try_divide(shared, F.length(held))
    jaro = F.coalesce(F.when(shared > 0, (parts + 1) / 3), F.lit(0.0))
    return jaro + prefix * F.lit(0.1) * (1 - jaro)


# C0 controls except tab, LF and CR; DEL; C1 controls; U+FFFE and U+FFFF.
CONTROL_CHARS = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F\\x7F-\\x9F\\x{FFFE}\\x{FFFF}]"


def strip_controls(c: ColumnLike) -> Column:
    """Remove control characters that break flat-file readers; everything else is kept."""
    return F.regexp_replace(col(c), CONTROL_CHARS, "")
