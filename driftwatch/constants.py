"""Names, thresholds and defaults shared by the operators."""

from __future__ import annotations

import datetime as _dt

# Model features in reference order: 28 anonymised components, then the
# log amount and the fractional hour of day.
FEATURES: list[str] = [f"v{i}" for i in range(1, 29)] + ["amount_log", "hour"]

# Alert thresholds on the largest feature PSI and on macro F1.
PSI_WARNING = 0.10
PSI_CRITICAL = 0.20
F1_THRESHOLD = 0.80

# Escalation bands of the on-call runbook (largest PSI, lower bounds).
BAND_SIGNIFICANT = 0.20
BAND_CRITICAL = 0.25

# PSI binning: deciles of the reference and additive smoothing of shares.
N_BINS = 10
SHARE_EPS = 1e-4

# Weekly batches: week 1 starts on this Monday (UTC).
BATCH_EPOCH = _dt.date(2024, 1, 1)
BATCH_PERIOD_DAYS = 7

# Served model versions.
CHAMPION = "gbt-2023.12"
CHALLENGER = "gbt-2024.06"

# Class labels used in per-class reports.
CLASS_NAMES = {0: "Legit", 1: "Fraud"}

# Alert wording: one fixed action per rule.
ACTION_DRIFT_CRITICAL = "Retrain and check upstream data"
ACTION_DRIFT_WARNING = "Watch closely; do not retrain yet"
ACTION_PERFORMANCE = "Retrain and check whether drift caused it"

SEVERITY_RANK = {"OK": 0, "WARNING": 1, "CRITICAL": 2}
