"""Threshold and exact-match classifiers that map a metric or code to a label."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsgauge.functions.columns import ColumnOrName, column

_COMPARISON_OPERATORS = {
    "<": operator.lt,
    ">": operator.gt,
    ">=": operator.ge,
    "=": operator.eq,
}


@dataclass(frozen=True)
class ThresholdClassifier:
    """Label a value by the first matching (threshold, label) step. Null and unmatched values get ``otherwise``."""

    test: str
    steps: Sequence[Sequence[Any]]
    otherwise: Any

    def __post_init__(self) -> None:
        if self.test not in _COMPARISON_OPERATORS:
            raise ValueError(
                f"A ladder's test must be one of {sorted(_COMPARISON_OPERATORS)}, not {self.test!r}"
            )

    def __call__(self, value: ColumnOrName) -> Column:
        value = column(value)
        compare = _COMPARISON_OPERATORS[self.test]
        if not self.steps:
            return F.lit(self.otherwise)
        (threshold, label), *remaining_steps = self.steps
        case_expr = F.when(compare(value, threshold), label)
        for threshold, label in remaining_steps:
            case_expr = case_expr.when(compare(value, threshold), label)
        return case_expr.otherwise(self.otherwise)


def exact_match_classifier(
    labels: Mapping[Any, Any], default: Any
) -> ThresholdClassifier:
    """Build a classifier that maps exact values to labels."""
    return ThresholdClassifier("=", tuple(labels.items()), default)
