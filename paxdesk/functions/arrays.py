"""Helpers for array columns."""

import json
import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence, element_type: str = "string") -> Column:
    """Build a constant array, sent to the JVM as a single literal regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def filter_in(values: Column | str, allowed: Iterable[str]) -> Column:
    """Keep the elements of a string array that are in ``allowed``, using a set lookup."""
    return F.call_function(
        "filter", values, F.expr(f"value -> {isin_sql('value', allowed)}")
    )


def filter_not_in(values: Column | str, excluded: Iterable[str]) -> Column:
    """Keep the elements of a string array that are not in ``excluded``, preserving duplicates."""
    return F.call_function(
        "filter", values, F.expr(f"value -> NOT {isin_sql('value', excluded)}")
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Spark does no subexpression elimination inside lambdas."""
    return F.get(F.transform(F.array(value), func), 0)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first maximum element."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def array_sum(values: Column) -> Column:
    """Sum an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def softmax(scores: Column) -> Column:
    """Compute the softmax of a small array, using score differences to avoid overflow on large scores."""
    return bind(
        scores,
        lambda all_scores: F.transform(
            all_scores,
            lambda score: 1
            / array_sum(F.transform(all_scores, lambda other: F.exp(other - score))),
        ),
    )


def element_counts(values: Column) -> Column:
    """Return a struct of the ``distinct`` elements (duplicated ones first) and the ``counts`` of the duplicated ones.

    Sorting keeps this cheap for long texts, since only the few duplicates are counted element by element.
    """

    def count_sorted(sorted_values: Column) -> Column:
        duplicates_expr = F.filter(
            sorted_values, lambda value, i: value == F.get(sorted_values, i + 1)
        )
        return bind(
            duplicates_expr,
            lambda duplicates: F.struct(
                F.array_union(duplicates, sorted_values).alias("distinct"),
                F.transform(_run_lengths(duplicates), lambda length: length + 1).alias(
                    "counts"
                ),
            ),
        )

    return bind(F.sort_array(values), count_sorted)


def _run_lengths(sorted_values: Column) -> Column:
    def lengths_from_ends(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(-1))
        )

    run_ends = F.transform(
        sorted_values,
        lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i),
    )
    return bind(F.array_compact(run_ends), lengths_from_ends)


def isin_sql(column_name: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate as a SQL string. ``Column.isin`` would make a JVM call for each value."""
    literals = [
        "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'" for value in sorted(values)
    ]
    return f"{column_name} IN ({', '.join(literals)})" if literals else "false"
