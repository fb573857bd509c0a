"""Profiling and audits of raw trip rows: shape, column statistics, nulls,
repeated trip keys, sign checks, fee reconciliation and feed hygiene.

All of them are single aggregations or filters over the scan; none collects
rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from ..config import (
    DEFAULT_COLUMNS,
    DEFAULT_RULES,
    FARE_COMPONENTS,
    PERIOD_END,
    PERIOD_START,
    CleaningRules,
    TripColumns,
)
from ..functions.predicates import all_of, known_key, negative_outside_exempt

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)
_FLOATING = (FloatType, DoubleType)
# Statistics of more columns at once exceed the fields for which Spark compiles an aggregation.
PROFILED_TOGETHER = 6


def table_shape(df: DataFrame) -> DataFrame:
    """One row: n_rows (repeats counted) and n_columns as read."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


_PROFILE_SCHEMA = (
    "column_name string, count bigint, mean double, stddev double, min double, "
    "max double, min_text string, max_text string"
)


def _profile_specs(df: DataFrame):
    """(name, index, numeric) of the profiled columns and the aggregates of each."""
    aggs, specs = [], []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        t = field.dataType
        if isinstance(t, _INTEGRAL + _FLOATING):
            x = c.cast("double")
            aggs.append(
                [
                    F.count(x).alias(f"n{i}"),
                    F.avg(x).alias(f"m{i}"),
                    F.stddev_samp(x).alias(f"s{i}"),
                    F.min(x).alias(f"lo{i}"),
                    F.max(x).alias(f"hi{i}"),
                ]
            )
            specs.append((field.name, i, True))
        elif isinstance(t, StringType):
            aggs.append([F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")])
            specs.append((field.name, i, False))
    return specs, aggs


def _profile_row(df: DataFrame, specs, aggs) -> DataFrame:
    """One row with the aggregates of all profiled columns.

    A few columns are aggregated at a time, numbers apart from texts, so that
    Spark compiles each aggregation; each reads its own columns only.
    """
    numbers = [a for a, (_, _, numeric) in zip(aggs, specs) if numeric]
    groups = [numbers[i : i + PROFILED_TOGETHER] for i in range(0, len(numbers), PROFILED_TOGETHER)]
    groups.append([a for a, (_, _, numeric) in zip(aggs, specs) if not numeric])
    return reduce(DataFrame.crossJoin, [df.agg(*sum(group, [])) for group in groups if group])


def _profile_rows(wide: DataFrame, specs) -> DataFrame:
    rows = []
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    for name, i, numeric in specs:
        n = F.col(f"n{i}")
        if numeric:
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    n.alias("count"),
                    F.col(f"m{i}").alias("mean"),
                    F.when(n >= 2, F.col(f"s{i}")).alias("stddev"),
                    F.col(f"lo{i}").alias("min"),
                    F.col(f"hi{i}").alias("max"),
                    null_s.alias("min_text"),
                    null_s.alias("max_text"),
                )
            )
        else:
            rows.append(
                F.struct(
                    F.lit(name).alias("column_name"),
                    n.alias("count"),
                    null_d.alias("mean"),
                    null_d.alias("stddev"),
                    null_d.alias("min"),
                    null_d.alias("max"),
                    F.col(f"lo{i}").alias("min_text"),
                    F.col(f"hi{i}").alias("max_text"),
                )
            )
    return wide.select(F.inline(F.array(*rows)))


def column_profile(df: DataFrame) -> DataFrame:
    """count, mean, sample stddev, min and max of every numeric and text column.

    Every column is read once; the wide row of all statistics is then turned
    into one row per column. Timestamps, dates and booleans
    are skipped. Numeric min and max are doubles (NaN ranks above numbers, and
    a NaN makes mean and stddev NaN); text columns get min_text and max_text
    in code point order instead. stddev is null below two values.
    """
    specs, aggs = _profile_specs(df)
    if not specs:
        return df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    return _profile_rows(_profile_row(df, specs, aggs), specs)


def raw_summaries(df: DataFrame) -> dict[str, DataFrame]:
    """Shape, null counts and column profile of df, computed together.

    The one-row aggregate holding every statistic is checkpointed (it is a
    few hundred numbers), and the three summaries are cut from it, so the
    input is not read once for each of them.
    """
    from ..config import checkpoint_dir

    specs, aggs = _profile_specs(df)
    nulls = [F.count_if(F.col(c).isNull()).cast("bigint").alias(f"z{i}") for i, c in enumerate(df.columns)]
    checkpoint_dir(df.sparkSession)
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *nulls)
    if specs:
        wide = wide.crossJoin(_profile_row(df, specs, aggs))
    wide = wide.checkpoint(eager=True)
    shape = wide.select(F.col("_rows").alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))
    counts = wide.select(*[F.coalesce(F.col(f"z{i}"), F.lit(0)).alias(c) for i, c in enumerate(df.columns)])
    profile = _profile_rows(wide, specs) if specs else df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    return {"shape": shape, "null_counts": counts, "profile": profile}


def null_counts(df: DataFrame) -> DataFrame:
    """One row, one bigint per column: its null count (NaN is a value)."""
    return df.agg(
        *[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns]
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in df.columns])


def columns_with_nulls(df: DataFrame) -> DataFrame:
    """column_name and null_count for the columns holding at least one null."""
    counts = null_counts(df)
    stack = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
    )
    return counts.select(F.inline(stack)).filter(F.col("null_count") > 0)


def duplicate_trip_keys(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Trip keys with two or more rows and their count; null key parts group."""
    return (
        df.groupBy(*cols.key)
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )


def unexpected_duplicate_keys(
    df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Repeated keys of known vendors other than the one that posts reversals."""
    vendor = F.col(cols.vendor)
    return duplicate_trip_keys(
        df.filter(vendor.isNotNull() & (vendor != F.lit(rules.exempt_vendor))), cols
    )


def unexpected_among_duplicate_keys(
    duplicate_keys: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """unexpected_duplicate_keys, taken from an already computed duplicate_trip_keys.

    The vendor is part of the key, so filtering the repeated keys gives the
    same rows as grouping the filtered input, without a second aggregation.
    """
    vendor = F.col(cols.vendor)
    return duplicate_keys.filter(vendor.isNotNull() & (vendor != F.lit(rules.exempt_vendor)))


def duplicate_trip_rows(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, null_safe: bool = False) -> DataFrame:
    """Every row whose key occurs in two or more rows, key columns first.

    By default only fully known keys qualify (an equality join never matches
    a null); null_safe=True also returns repeated keys with null parts.

    A window count per key would move every row of a key into one task; here
    the repeated keys are found by an aggregate (combined map-side) and the
    rows are kept by a left semi join on them. The key set grows with the
    data, so the join is left to the planner (sort-merge, or broadcast when
    the statistics prove it small; adaptive execution splits a skewed key).
    """
    rest = [c for c in df.columns if c not in cols.key]
    if not null_safe:
        known = df.filter(known_key(cols))
        keys = duplicate_trip_keys(known, cols).select(*cols.key)
        return known.join(keys, list(cols.key), "left_semi").select(*cols.key, *rest)
    keys = duplicate_trip_keys(df, cols).select(*[F.col(k).alias(f"_k_{k}") for k in cols.key])
    cond = None
    for k in cols.key:
        term = F.col(k).eqNullSafe(F.col(f"_k_{k}"))
        cond = term if cond is None else cond & term
    return df.join(keys, cond, "left_semi").select(*cols.key, *rest)


def duplicate_rows_first_100(df: DataFrame, n: int = 100, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """The first n duplicate rows by key, then every other column, ascending.

    Nulls sort first and NaN last. The ordering covers all columns, so the
    cut is deterministic; it plans as a top-k.
    """
    rows = duplicate_trip_rows(df, cols)
    return rows.orderBy(*[F.asc_nulls_first(c) for c in rows.columns]).limit(n)


def positive_amount_count(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows whose fare, tip and total are all strictly positive."""
    cond = all_of(F.col(a) > 0 for a in cols.amounts)
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint").alias("positive_rows"))


def unexpected_negative_amounts(
    df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Rows of known non-exempt vendors with a negative fare, tip or total."""
    return df.filter(negative_outside_exempt(cols, rules))


def fee_reconciliation(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Rows whose total differs (in cents) from the sum of its parts.

    Missing or NaN parts count as 0. Sums are formed and rounded half up to
    cents as decimals, so the test does not depend on binary fractions. Rows
    with an amount too large for the decimals are compared as doubles.
    """
    from pyspark.sql.types import DecimalType

    def money(c):
        x = F.col(c).cast("double")
        return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)

    present = [c for c in FARE_COMPONENTS if c in df.columns]
    total = F.col(cols.total)
    fare = F.col(cols.fare)
    base = df.filter(total.isNotNull() & ~F.isnan(total) & fare.isNotNull() & ~F.isnan(fare))
    # Nine parts of up to 14 integer digits stay exact in decimal(20, 6) sums.
    dec = DecimalType(20, 6)
    parts = [money(c).try_cast(dec) for c in present]
    summed = parts[0]
    for p in parts[1:]:
        summed = summed + p
    exact = F.round(summed, 2)
    rough = money(present[0]) if present else F.lit(0.0)
    for c in present[1:]:
        rough = rough + money(c)
    component_sum = F.coalesce(exact.cast("double"), rough)
    difference = F.coalesce(F.round(total.try_cast(dec) - exact, 2).cast("double"), total - rough)
    return base.select(
        *cols.key,
        total.alias("total_amount"),
        component_sum.alias("component_sum"),
        difference.alias("difference"),
    ).filter(F.col("difference") != 0)


def reversal_pairs(
    df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Keys of the reversing vendor holding both a charge and a reversal."""
    total = F.col(cols.total)
    scoped = df.filter(
        known_key(cols)
        & (F.col(cols.vendor) == F.lit(rules.exempt_vendor))
        & total.isNotNull()
        & ~F.isnan(total)
        & (total != 0)
    )
    pairs = scoped.groupBy(*cols.key).agg(
        F.count_if(total > 0).alias("n_charges"),
        F.count_if(total < 0).alias("n_reversals"),
        F.max(F.when(total > 0, total)).alias("charge_total"),
        F.min(F.when(total < 0, total)).alias("reversal_total"),
    )
    return pairs.filter((F.col("n_charges") > 0) & (F.col("n_reversals") > 0)).withColumn(
        "exact_reversal", F.col("charge_total") == -F.col("reversal_total")
    )


def out_of_period_trips(
    df: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    cols: TripColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Rows with a pickup outside [start, end), by pickup month."""
    pickup = F.col(cols.pickup)
    lo = F.lit(start).cast(df.schema[cols.pickup].dataType)
    hi = F.lit(end).cast(df.schema[cols.pickup].dataType)
    outside = df.filter(pickup.isNotNull() & ((pickup < lo) | (pickup >= hi)))
    return outside.groupBy(F.date_format(pickup, "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(cols.vendor).alias("n_vendors"),
    )


def store_and_forward_share(df: DataFrame, cols: TripColumns = DEFAULT_COLUMNS) -> DataFrame:
    """Per vendor: rows held in the vehicle and sent late, odd and missing flags."""
    flag = F.upper(F.regexp_replace(F.col(cols.store_and_forward), r"^\s+|\s+$", ""))
    held = F.count_if(flag == "Y")
    odd = F.count_if(flag.isNotNull() & ~flag.isin("Y", "N"))
    n = F.count(F.lit(1))
    return df.groupBy(cols.vendor).agg(
        n.alias("n_rows"),
        held.alias("held_rows"),
        odd.alias("odd_flag_rows"),
        F.count_if(F.col(cols.store_and_forward).isNull()).alias("null_flag_rows"),
        (held / n).alias("held_share"),
    )
