"""Small helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, replaced: Sequence[str]) -> list[Column]:
    """All columns of ``df`` but those an operator is about to write."""
    gone = {c.lower() for c in replaced}
    return [named(c) for c in df.columns if c.lower() not in gone]


def row_function(function: Callable[..., tuple], schema: str, fields: Sequence[str]):
    """A vectorised UDF that calls ``function`` on each row's values and returns its tuple as a struct.

    It counts as non-deterministic so that Spark never runs it twice, once
    for a filter on its result and once for the result itself.
    """

    @F.pandas_udf(schema)
    def run(*columns: pd.Series) -> pd.DataFrame:
        rows = [function(*values) for values in zip(*columns)]
        return pd.DataFrame({f: pd.Series([r[i] for r in rows], dtype=object) for i, f in enumerate(fields)})

    return run.asNondeterministic()


def add_fields(df: DataFrame, function: Callable[..., tuple], schema: str, inputs: Sequence[Column | str]) -> DataFrame:
    """``df`` with the fields of ``schema`` ("name type, ...") computed per row; columns of these names are replaced."""
    small_batches(df.sparkSession)
    fields = [part.split()[0] for part in schema.split(",")]
    made = next(f"made{i}" for i in range(len(df.columns) + 1) if f"made{i}" not in {c.lower() for c in df.columns})
    wide = df.select(*others(df, fields), row_function(function, schema, fields)(*inputs).alias(made))
    return wide.select(*others(wide, [made]), f"{made}.*")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """From now on the session hands Python workers at most ``rows`` rows at a time.

    Texts can be long, and Spark holds whole batches of them outside its heap.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def part_of(column: str) -> Column:
    """One of 64 parts for a value, so that the rows of one key can be dealt to several tasks."""
    return F.pmod(F.xxhash64(column), F.lit(64)).cast("int")


def with_totals(df: DataFrame, keys: Sequence[str], spread_by: str, having: str = "true", **totals: Column) -> DataFrame:
    """``df`` with aggregates of each group on all of its rows; groups whose totals don't meet ``having`` are left out.

    Totals are added up per task first and come back to each part of the group,
    dealt by ``spread_by``.  So no task gets all rows of a large group, and a
    small group costs no more than its rows.  Rows with a null key are left out.
    """
    part = part_of(spread_by)
    found = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part))
    whole = df.groupBy(*keys).agg(*[value.alias(name) for name, value in totals.items()], found.alias("parts")).where(having)
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftrightunsigned", F.col("parts"), i).bitwiseAND(F.lit(1)) == 1)
    return df.withColumn("part", part).join(whole.withColumn("part", F.explode(held)).drop("parts"), [*keys, "part"]).drop("part")


def spread_join(df: DataFrame, values: DataFrame, key: str, spread_by: str) -> DataFrame:
    """``df`` joined to ``values``, one row per ``key``; the rows of a frequent key are dealt to several tasks by ``spread_by``."""
    dealt = df.withColumn("part", part_of(spread_by))
    return dealt.join(dealt.select(key, "part").distinct().join(values, key), [key, "part"]).drop("part")
