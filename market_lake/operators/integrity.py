"""Checks for the not-null, length, unique and foreign-key constraints that Parquet does not enforce."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_lake.schemas import FACT_TABLE, FOREIGN_KEYS, MODEL
from market_lake.star import Star


def key_usage(model: Star, table_name: str) -> DataFrame:
    """Count a table's ``rows`` per foreign key and ``value``, flagging unmatched values as ``orphan``.

    Values are aggregated before the lookup, so all keys share one scan and one skew-free join.
    Tables with a ``run_date`` are counted per run, and per-run dimensions match only their own run.
    """
    table = model.table(table_name)
    dimensions = {
        key: model.table(target) for key, target in MODEL[table_name].references.items()
    }

    def build_lookup_key(key: str) -> Column:
        has_run_date = "run_date" in dimensions[key].columns
        scope = F.unix_date("run_date") if has_run_date else F.lit(0)
        return F.struct(
            F.lit(key).alias("key_name"),
            F.col(key).alias("value"),
            scope.alias("scope"),
        )

    join_keys = ["key_name", "value", "scope"]
    members = (
        df.select(build_lookup_key(key).alias("member"))
        for key, df in dimensions.items()
    )
    dimension_keys = reduce(DataFrame.union, members).select("member.*").distinct()
    run_columns = ["run_date"] if "run_date" in table.columns else []
    return (
        table.select(
            *run_columns, F.inline(F.array(*map(build_lookup_key, dimensions)))
        )
        .groupBy(*run_columns, *join_keys)
        .agg(F.count("*").alias("rows"))
        .join(dimension_keys.withColumn("known", F.lit(True)), join_keys, "left")
        .select(
            *run_columns,
            "key_name",
            "value",
            "rows",
            F.col("known").isNull().alias("orphan"),
        )
    )


def check_fact_keys(runs: Star) -> DataFrame:
    """Return each run's distinct ``date_keys`` and its ``facts``, ``undated`` and ``orphan_<key>`` counts."""

    def count_rows_where(key: str, condition: Column) -> Column:
        return F.sum(
            F.when((F.col("key_name") == key) & condition, F.col("rows")).otherwise(0)
        )

    return (
        key_usage(runs, FACT_TABLE)
        .groupBy("run_date")
        .agg(
            count_rows_where("date_key", F.lit(True)).alias("facts"),
            F.collect_set(
                F.when(F.col("key_name") == "date_key", F.col("value"))
            ).alias("date_keys"),
            count_rows_where("date_key", F.col("value").isNull()).alias("undated"),
            *(
                count_rows_where(key, F.col("orphan")).alias(f"orphan_{key}")
                for key in FOREIGN_KEYS
            ),
        )
    )


def check_new_fact_keys(runs: Star) -> DataFrame:
    """Check newly built runs like ``check_fact_keys``, but without shuffling the facts.

    In these runs ``crypto_key`` is either valid or null, so only the three small dimensions are joined.
    """
    facts = runs.facts.withColumn("has_crypto_key", F.col("crypto_key"))
    for key in FOREIGN_KEYS[1:]:
        members = runs.table(MODEL[FACT_TABLE].references[key]).select("run_date", key)
        lookup = members.coalesce(1).distinct().withColumn(f"has_{key}", F.lit(True))
        facts = facts.join(
            F.broadcast(lookup) if key == "date_key" else lookup,
            ["run_date", key],
            "left",
        )
    return facts.groupBy("run_date").agg(
        F.count("*").alias("facts"),
        F.count_if(F.col("date_key").isNull()).alias("undated"),
        F.count_if(F.col("market_cap_rank").isNull()).alias("null_ranks"),
        *(
            F.count_if(F.col(f"has_{key}").isNull()).alias(f"orphan_{key}")
            for key in FOREIGN_KEYS
        ),
    )


def check_referential_integrity(runs: Star) -> DataFrame:
    """Count orphan facts per run and foreign key, flagging the first check that would fail the run."""
    first_failed_key = F.coalesce(
        *(F.when(F.col(f"orphan_{key}") > 0, key) for key in FOREIGN_KEYS)
    )
    checks = (
        F.struct(
            F.lit(key).alias("key_name"),
            F.lit(check_order).cast("long").alias("check_order"),
            F.col(f"orphan_{key}").alias("orphan_facts"),
            (F.col(f"orphan_{key}") == 0).alias("passed"),
            first_failed_key.eqNullSafe(key).alias("first_failure"),
        )
        for check_order, key in enumerate(FOREIGN_KEYS, start=1)
    )
    return check_fact_keys(runs).select("run_date", F.inline(F.array(*checks)))


def meets_text_constraints(table_name: str, text_columns: Sequence[str]) -> Column:
    """Return whether all given columns are non-null and within the table's length limits."""
    max_lengths = MODEL[table_name].max_length
    conditions = (
        F.col(c).isNotNull() & (F.length(c) <= max_lengths[c]) for c in text_columns
    )
    return reduce(operator.and_, conditions)


def count_constraint_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Count a dimension's ``incomplete`` and ``overlong`` rows per run.

    The ``not_null`` and ``length`` maps hold the violation counts per column. A static dimension shared
    by all runs produces one row with a null ``run_date``.
    """
    spec = MODEL[table_name]
    null_checks = {column: F.col(column).isNull() for column in spec.required}
    length_checks = {
        column: F.length(column) > limit for column, limit in spec.max_length.items()
    }

    def count_by_column(checks: dict[str, Column]) -> Column:
        return F.map_from_arrays(
            F.lit(list(checks)), F.array(*map(F.count_if, checks.values()))
        )

    run_date = (
        F.col("run_date") if "run_date" in df.columns else F.lit(None).cast("date")
    )
    return df.groupBy(run_date.alias("run_date")).agg(
        F.lit(table_name).alias("table_name"),
        F.count_if(reduce(operator.or_, null_checks.values())).alias("incomplete"),
        F.count_if(reduce(operator.or_, length_checks.values())).alias("overlong"),
        count_by_column(null_checks).alias("not_null"),
        count_by_column(length_checks).alias("length"),
    )


def audit_constraints(warehouse: Star) -> DataFrame:
    """Return the violation count for every declared constraint, including zero counts."""
    return reduce(
        DataFrame.unionByName,
        (_audit_table(warehouse, table_name) for table_name in MODEL),
    )


def _audit_table(warehouse: Star, table_name: str) -> DataFrame:
    spec = MODEL[table_name]
    table = warehouse.table(table_name)
    not_null_rules = [
        (c, "not_null", F.count_if(F.col(c).isNull())) for c in spec.required
    ]
    length_rules = [
        (c, "length", F.count_if(F.length(c) > limit))
        for c, limit in spec.max_length.items()
    ]
    unique_rules = [
        (c, "unique", F.count(c) - F.count_distinct(c))
        for c in (spec.key, *spec.also_unique)
    ]
    # Count duplicates separately so that only the key columns are shuffled.
    results = _evaluate_rules(table, not_null_rules + length_rules).union(
        _evaluate_rules(table, unique_rules)
    )
    if spec.references:
        orphans = key_usage(warehouse, table_name).filter(
            F.col("orphan") & F.col("value").isNotNull()
        )
        orphan_counts = {
            c: F.sum(F.when(F.col("key_name") == c, F.col("rows")))
            for c in spec.references
        }
        fk_rules = [
            (c, "foreign_key", F.coalesce(total, F.lit(0)))
            for c, total in orphan_counts.items()
        ]
        results = results.union(_evaluate_rules(orphans, fk_rules))
    return results.select(F.lit(table_name).alias("table_name"), "*")


def _evaluate_rules(
    table: DataFrame, rules: list[tuple[str, str, Column]]
) -> DataFrame:
    results = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for column, rule, count in rules
    )
    return table.agg(F.array(*results).alias("results")).select(F.inline("results"))
