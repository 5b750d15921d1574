"""Predict the cause of packet loss from flow metrics when the probe could not identify it.

Each cause is modelled as a multivariate normal distribution over the features (quadratic discriminant analysis).
Training is a single aggregation that returns one row per cause, and scoring is plain column arithmetic, so neither
iterates over the flows nor depends on a random seed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

KNOWN_CAUSES = (
    "CONGESTION",
    "HARDWARE_DEGRADATION",
    "LINK_SATURATION",
    "DUPLEX_MISMATCH",
    "MTU_MISMATCH",
    "BGP_INSTABILITY",
)

# Log-scale metrics that span orders of magnitude. Unlike log, asinh is defined for zero and negative values.
_FEATURES = {
    "x_loss": "asinh(packet_loss_pct)",
    "x_latency": "asinh(latency_ms)",
    "x_jitter": "asinh(jitter_ms)",
    "x_utilization": "asinh(bandwidth_util_pct / 100) * 10",
    "x_bytes_in": "asinh(bytes_in)",
    "x_bytes_out": "asinh(bytes_out)",
}

# Eigenvalue floor that keeps the covariance matrix invertible for causes with few or identical examples.
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class CauseProfile:
    """Fitted feature distribution for one packet loss cause."""

    cause: str
    examples: int
    means: np.ndarray
    covariance: np.ndarray

    def log_density(self) -> str:
        """Return SQL for a flow's log(examples * density), up to a constant. Null features are mean-imputed."""
        variances, eigenvectors = np.linalg.eigh(self.covariance)
        variances = np.maximum(variances, _MIN_VARIANCE)
        centered = [
            f"coalesce({name} - {mean:.9e}, 0)"
            for name, mean in zip(_FEATURES, self.means, strict=True)
        ]
        distances = (
            " + ".join(
                f"{weight:.9e} * {feature}"
                for weight, feature in zip(axis, centered, strict=True)
            )
            for axis in (eigenvectors / np.sqrt(variances)).T
        )
        log_scale = np.log(self.examples) - np.log(variances).sum() / 2
        return f"{log_scale:.9e} - ({' + '.join(f'pow({distance}, 2)' for distance in distances)}) / 2"


def fit_cause_profiles(
    flows: DataFrame, causes: Sequence[str] = KNOWN_CAUSES
) -> list[CauseProfile]:
    """Fit a profile for each of ``causes`` that has at least one labelled flow."""
    labelled = _with_features(flows.filter(F.col("root_cause").isin(*causes)))
    moments = labelled.groupBy("root_cause").agg(
        F.count("*").alias("examples"),
        F.array(*map(F.avg, _FEATURES)).alias("means"),
        F.array(
            *(F.covar_pop(a, b) for a, b in combinations_with_replacement(_FEATURES, 2))
        ).alias("covariances"),
    )
    return [_profile_from_moments(row) for row in sorted(moments.collect())]


def predict_causes(flows: DataFrame, profiles: Sequence[CauseProfile]) -> DataFrame:
    """Add the most likely ``predicted_cause`` and its probability, ``confidence``. Both are null without profiles."""
    if not profiles:
        return flows.selectExpr(
            "*", "string(NULL) AS predicted_cause", "double(NULL) AS confidence"
        )
    scored = _with_features(flows).withColumn(
        "scores", F.array(*(F.expr(p.log_density()) for p in profiles))
    )
    max_score = F.array_max("scores")
    cause = F.element_at(
        F.lit([p.cause for p in profiles]),
        F.array_position("scores", max_score).cast("int"),
    )
    softmax_denominator = sum(
        F.exp(F.col("scores")[i] - max_score) for i in range(len(profiles))
    )
    return scored.select(
        *flows.columns,
        cause.alias("predicted_cause"),
        (1 / softmax_denominator).alias("confidence"),
    )


def packet_loss_cause_model(flows: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled anomalies before ``cutoff`` and predict a cause for every anomaly at or after it."""
    anomalies = flows.filter("anomaly_flag")
    is_recent = F.col("event_timestamp") >= cutoff
    predictions = predict_causes(
        anomalies.filter(is_recent), fit_cause_profiles(anomalies.filter(~is_recent))
    )
    return predictions.select(
        "event_timestamp",
        "segment_id",
        "src_ip",
        "dst_ip",
        "root_cause",
        "predicted_cause",
        "confidence",
    )


def _with_features(flows: DataFrame) -> DataFrame:
    return flows.withColumns(
        {name: F.expr(formula) for name, formula in _FEATURES.items()}
    )


def _profile_from_moments(moments: Row) -> CauseProfile:
    upper = np.zeros((len(_FEATURES), len(_FEATURES)))
    upper[np.triu_indices(len(_FEATURES))] = _known(moments.covariances)
    return CauseProfile(
        moments.root_cause,
        moments.examples,
        _known(moments.means),
        upper + np.triu(upper, 1).T,
    )


def _known(values: Sequence[float | None]) -> np.ndarray:
    """Convert to a float array, replacing nulls (from all-null features) and non-finite values with 0."""
    return np.nan_to_num(np.array(values, dtype=float), posinf=0, neginf=0)
