"""Compile fitted trees to column expressions so that scoring needs no Python worker."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr, tanh

# Evaluates to zero and excludes its projection from whole-stage codegen, which would put all trees
# in one method too large to compile. A standalone projection is split into small methods.
_UNFUSED_ZERO = "aggregate(array(0D), 0D, (total, zero) -> total)"


def leaf_sum(
    trees: np.ndarray, features: Sequence[str], node_values: np.ndarray
) -> Column:
    """Sum ``node_values`` over the leaves that a row reaches, one per tree."""
    return expr(
        _balanced_sum([_UNFUSED_ZERO, *_tree_expressions(trees, features, node_values)])
    )


def leaf_array(
    trees: np.ndarray, features: Sequence[str], node_values: np.ndarray
) -> Column:
    """Return an array of ``node_values`` at the leaves that a row reaches, one per tree."""
    first, *rest = _tree_expressions(trees, features, node_values)
    return expr(f"array({', '.join([f'{_UNFUSED_ZERO} + {first}', *rest])})")


def probability(log_odds: Column) -> Column:
    return 0.5 + 0.5 * tanh(log_odds / 2)


def step_function(column: str, edges: np.ndarray, values: np.ndarray) -> Column:
    """Build a step function: ``values[0]``, then the next value from each ascending edge onward."""

    def build_search(low: int, high: int) -> str:
        if (values[low : high + 1] == values[low]).all():
            return _literal(values[low])
        mid = (low + high) // 2
        below = build_search(low, mid)
        above = build_search(mid + 1, high)
        return f"if({_quote_identifier(column)} < {_literal(edges[mid])}, {below}, {above})"

    return expr(f"{_UNFUSED_ZERO} + {build_search(0, len(edges))}")


def _tree_expressions(
    trees: np.ndarray, features: Sequence[str], node_values: np.ndarray
) -> list[str]:
    def to_sql(tree: np.ndarray, tree_values: np.ndarray, node: int = 0) -> str:
        if 2 * node + 1 >= len(tree):
            return _literal(tree_values[node])
        split = tree[node]
        left = to_sql(tree, tree_values, 2 * node + 1)
        if (
            split["feature"] < 0
            or (right := to_sql(tree, tree_values, 2 * node + 2)) == left
        ):
            return left
        # Missing values fail both comparisons. That includes NaN, which Spark orders above all numbers.
        value = _quote_identifier(features[split["feature"]])
        threshold = _literal(split["threshold"])
        if split["gap_right"]:
            return f"if(double({value}) < {threshold}, {left}, {right})"
        return f"if(nanvl(double({value}), NULL) >= {threshold}, {right}, {left})"

    return list(map(to_sql, trees, node_values))


def _balanced_sum(terms: list[str]) -> str:
    """Sum the terms as a balanced binary tree to keep the expression shallow."""
    terms = [term for term in terms if term != _literal(0)]
    half = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:half])} + {_balanced_sum(terms[half:])})"
        if half
        else terms[0]
    )


def _literal(number: float) -> str:
    return (
        f"{float(number) + 0.0!r}D" if math.isfinite(number) else f"double('{number}')"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
