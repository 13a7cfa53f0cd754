"""Audit how the staging rules transform raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from reviewloom.marts.staging import StagingRule

OUTCOMES = ("missing", "defaulted", "discarded", "altered", "unchanged")


def audit_rules(df: DataFrame, rules: Sequence[StagingRule]) -> DataFrame:
    """Count the values with each of the `OUTCOMES` per snapshot and raw column."""
    # There are few distinct outcome combinations, so aggregate before unpivoting.
    outcomes_df = _with_staged_columns(df, rules).select(
        "run_date", *(_classify_outcome(rule).alias(rule.source) for rule in rules)
    )
    combination_counts_df = outcomes_df.groupBy(*outcomes_df.columns).count()
    unpivoted_df = combination_counts_df.unpivot(
        ["run_date", "count"], None, "column_name", "outcome"
    )
    return unpivoted_df.groupBy("run_date", "column_name").agg(
        *(
            F.sum(when(col("outcome") == outcome, col("count")).otherwise(0)).alias(
                outcome
            )
            for outcome in OUTCOMES
        )
    )


def changed_values(df: DataFrame, rules: Sequence[StagingRule]) -> DataFrame:
    """Return each distinct raw value that a rule changes, with its staged value and frequency.

    All rules must have the same input type and the same output type.
    """
    change_structs = [
        struct(
            lit(rule.source).alias("column_name"),
            col(rule.source).alias("raw_value"),
            col(f"staged_{rule.source}").alias("staged_value"),
            _classify_outcome(rule).alias("outcome"),
        )
        for rule in rules
    ]
    values_df = _with_staged_columns(df, rules).select(inline(array(*change_structs)))
    changed_df = values_df.filter(~col("outcome").isin("missing", "unchanged"))
    return changed_df.groupBy(*changed_df.columns).agg(count("*").alias("occurrences"))


def _with_staged_columns(df: DataFrame, rules: Sequence[StagingRule]) -> DataFrame:
    return df.withColumns({f"staged_{rule.source}": rule.staged() for rule in rules})


def _classify_outcome(rule: StagingRule) -> Column:
    raw = col(rule.source)
    staged = col(f"staged_{rule.source}")
    return (
        when(raw.isNull() & staged.isNull(), "missing")
        .when(raw.isNull(), "defaulted")
        .when(staged.isNull(), "discarded")
        .when(raw != staged, "altered")
        .otherwise("unchanged")
    )
