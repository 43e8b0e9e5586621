"""Declarative data quality checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelflift.functions.logic import first_match
from shelflift.operators.joins import join_table
from shelflift.operators.keys import flag_orphans
from shelflift.operators.reshape import create_constant_table, union_all

Severity = Literal["error", "warn"]


@dataclass(frozen=True)
class Check:
    """A data quality check on one column. Create instances with the factory functions below."""

    model: str
    column: str
    test: str
    severity: Severity = "error"
    accepted: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None


def unique(model: str, column: str, severity: Severity = "error") -> Check:
    """Create a uniqueness check. Each duplicated non-null value counts as one failure."""
    return Check(model, column, "unique", severity)


def not_null(model: str, column: str, severity: Severity = "error") -> Check:
    """Create a not-null check. Each row with a null value counts as one failure."""
    return Check(model, column, "not_null", severity)


def primary_key(model: str, column: str) -> tuple[Check, Check]:
    """Create uniqueness and not-null checks for a primary key column."""
    return unique(model, column), not_null(model, column)


def accepted_values(
    model: str, column: str, values: Sequence[str], severity: Severity = "error"
) -> Check:
    """Create a check that counts each distinct non-null value not in ``values`` as one failure."""
    return Check(model, column, "accepted_values", severity, accepted=tuple(values))


def relationship(
    model: str,
    column: str,
    parent: str,
    parent_column: str,
    severity: Severity = "error",
) -> Check:
    """Create a foreign key check. Each row whose non-null key is missing from the parent fails."""
    return Check(
        model, column, "relationships", severity, parent=(parent, parent_column)
    )


def run_checks(
    checks: Sequence[Check], get_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Report ``failures`` and a ``status`` of pass, warn or fail for each check.

    Failed checks are reported as rows rather than raised. Each table is scanned once regardless of
    how many checks it has, and all tables share one shuffle.

    Args:
        get_table: Returns the DataFrame for a table name.
    """
    checks_by_model: dict[str, dict[int, Check]] = {}
    for check_id, check in enumerate(checks):
        checks_by_model.setdefault(check.model, {})[check_id] = check
    candidates = union_all(
        _select_candidate_failures(model, model_checks, get_table)
        for model, model_checks in checks_by_model.items()
    )
    candidate_counts = (
        candidates.groupBy("check_id", "value")
        .agg(F.count("*").alias("copies"))
        .groupBy("check_id")
        .agg(
            F.sum("copies").alias("suspect_rows"),
            F.count("*").alias("suspect_values"),
            F.expr("count_if(copies > 1)").alias("repeated_values"),
        )
    )
    check_definitions = create_constant_table(
        candidates.sparkSession,
        [(i, c.model, c.column, c.test, c.severity) for i, c in enumerate(checks)],
        "check_id int, model string, column_name string, test string, severity string",
    )
    failures = F.expr(
        "CASE test WHEN 'unique' THEN repeated_values"
        " WHEN 'accepted_values' THEN suspect_values ELSE suspect_rows END"
    )
    status = first_match(
        {"pass": "failures = 0", "warn": "severity = 'warn'"}, otherwise="fail"
    )
    return (
        join_table(check_definitions, candidate_counts, ["check_id"])
        .withColumn("failures", F.coalesce(failures, F.lit(0)))
        .select(
            "model",
            "column_name",
            "test",
            "severity",
            "failures",
            status.alias("status"),
        )
    )


def check_grain(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Return a one-row summary of null and duplicate keys at the given grain."""
    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in grain)
    return (
        df.groupBy(*grain)
        .agg(F.count("*").alias("copies"))
        .selectExpr("copies", f"if({keys_not_null}, copies, 0) AS keyed")
        .selectExpr(
            "coalesce(sum(copies), 0) AS row_count",
            "coalesce(sum(copies - keyed), 0) AS null_key_rows",
            "count_if(keyed > 0) AS distinct_keys",
            "count_if(keyed > 1) AS repeated_keys",
            "coalesce(max(keyed), 0) AS max_rows_per_key",
        )
        .withColumn("surplus_rows", F.expr("row_count - null_key_rows - distinct_keys"))
    )


def _select_candidate_failures(
    model: str, checks: dict[int, Check], get_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return the ``check_id`` and ``value`` for every row of a table that may fail a check."""
    df = get_table(model)
    candidates = []
    for check_id, check in checks.items():
        if check.parent:
            parent, parent_column = check.parent
            orphan_flag = f"_orphan_{check_id}"
            df = flag_orphans(
                df, check.column, get_table(parent), [parent_column], orphan_flag
            )
            is_candidate = F.col(orphan_flag) == 1
        else:
            is_candidate = _is_candidate_failure(check)
        candidate = F.expr(
            f"struct({check_id} AS check_id, string({check.column}) AS value)"
        )
        candidates.append(F.when(is_candidate, candidate))
    return df.select(F.inline(F.array(*candidates))).filter("check_id IS NOT NULL")


def _is_candidate_failure(check: Check) -> Column:
    value = F.col(check.column)
    if check.test == "not_null":
        return value.isNull()
    if check.test == "accepted_values":
        return value.isNotNull() & ~value.isin(*check.accepted)
    return value.isNotNull()
