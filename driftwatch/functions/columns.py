"""Column expressions: derived features, status bands and seeded randomness.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftwatch.constants import (
    BAND_CRITICAL,
    BAND_SIGNIFICANT,
    BATCH_EPOCH,
    BATCH_PERIOD_DAYS,
    PSI_CRITICAL,
    PSI_WARNING,
)

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_amount(amount) -> Column:
    """ln(1 + amount); NULL when the amount is NULL or at most -1."""
    a = _col(amount)
    return F.when(a > -1, F.log1p(a))


def hour_of_day(seconds) -> Column:
    """Fractional hour in [0, 24) from elapsed seconds, also for negative input."""
    return F.pmod(_col(seconds).cast("double"), F.lit(86400.0)) / F.lit(3600.0)


def epoch_day(ts) -> Column:
    """Whole UTC days since 1970-01-01 of a timestamp, independent of the session zone."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY))


def _epoch_days_of(date) -> int:
    import datetime as dt

    return (date - dt.date(1970, 1, 1)).days


def batch_index(ts, epoch=BATCH_EPOCH, period_days: int = BATCH_PERIOD_DAYS) -> Column:
    """1-based period number of a timestamp: floor(days since epoch / period) + 1.

    Days are whole UTC calendar days; times before the epoch give 0 or
    negative numbers (floor rounds toward minus infinity).
    """
    days = epoch_day(ts) - F.lit(_epoch_days_of(epoch))
    return (F.floor(days / F.lit(period_days)) + 1).cast("int")


def batch_of_date(date, epoch=BATCH_EPOCH, period_days: int = BATCH_PERIOD_DAYS) -> int:
    """The same period number for a Python date (a scheduled run date)."""
    days = (date - epoch).days
    return days // period_days + 1


def psi_status(psi, warning: float = PSI_WARNING, critical: float = PSI_CRITICAL) -> Column:
    """CRITICAL from the critical threshold, WARNING from the warning one, else OK."""
    p = _col(psi)
    return (
        F.when(p >= critical, F.lit("CRITICAL"))
        .when(p >= warning, F.lit("WARNING"))
        .otherwise(F.lit("OK"))
    )


def escalation_band(
    psi,
    warning: float = PSI_WARNING,
    significant: float = BAND_SIGNIFICANT,
    critical: float = BAND_CRITICAL,
) -> Column:
    """The runbook's four bands: stable, warning, significant, critical."""
    p = _col(psi)
    return (
        F.when(p < warning, F.lit("stable"))
        .when(p < significant, F.lit("warning"))
        .when(p < critical, F.lit("significant"))
        .when(p.isNotNull(), F.lit("critical"))
    )


def clean_status(status) -> Column:
    """Stored status text trimmed of spaces and upper-cased."""
    return F.upper(F.trim(_col(status)))


def clean_category(value) -> Column:
    """Category text trimmed of spaces and lower-cased; other characters kept."""
    return F.lower(F.trim(_col(value)))


def drift_magnitude(week) -> Column:
    """Stress-test shift in standard deviations: none to week 4, then 0.15 a week, then 0.25."""
    w = _col(week).cast("double")
    return (
        F.when(w <= 4, F.lit(0.0))
        .when(w <= 8, F.lit(0.15) * (w - 4))
        .otherwise(F.lit(0.60) + F.lit(0.25) * (w - 8))
    )


def drift_phase(magnitude) -> Column:
    """none at 0, gradual up to 0.60, severe above."""
    m = _col(magnitude)
    return (
        F.when(m == 0, F.lit("none"))
        .when(m <= 0.60 + 1e-12, F.lit("gradual"))
        .otherwise(F.lit("severe"))
    )


def seeded_hash(seed, *keys) -> Column:
    """Repeatable 32-bit integer from md5('seed:key...'), independent of partitioning.

    The first eight hex digits of the digest, read as an unsigned integer.
    """
    parts = [F.lit(f"{seed}")]
    for k in keys:
        parts += [F.lit(":"), _col(k).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("long")


def seeded_uniform(seed, *keys) -> Column:
    """A repeatable draw in [0, 1) from :func:`seeded_hash`."""
    return seeded_hash(seed, *keys) / F.lit(4294967296.0)


def seeded_normal(seed, *keys) -> Column:
    """A repeatable standard normal draw (Box-Muller over two seeded uniforms)."""
    u1 = (seeded_hash(f"{seed}:n1", *keys) + F.lit(1.0)) / F.lit(4294967297.0)
    u2 = seeded_uniform(f"{seed}:n2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def fixed_decimals(x, places: int) -> Column:
    """Round half away from zero, then print with exactly ``places`` decimals."""
    return F.format_string(f"%.{places}f", F.round(_col(x), places))
