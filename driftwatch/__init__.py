"""Spark-native monitoring of a deployed fraud classifier.

The library compares production batches with a stored reference sample
(Population Stability Index and two-sample tests), measures the served
model's quality per batch, turns thresholds into alerts and answers the
follow-up questions an on-call engineer asks (when did the shift start,
is it lasting, should the model be retrained).

Every operator takes and returns DataFrames.  Loops over batches and
features of a script become grouping keys of one long table
``(week, feature, value)``, so the number of Spark jobs does not grow
with either.
"""

from driftwatch.constants import FEATURES

__all__ = ["FEATURES"]
