"""Run configuration: the reference time and the thresholds, lists and labels used to classify data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from opsgauge.functions.ladders import ThresholdClassifier, exact_match_classifier


@dataclass(frozen=True)
class Settings:
    """All parameters that affect a run's results, other than the input data.

    ``as_of`` replaces the wall clock to make runs reproducible. A naive datetime is interpreted as UTC.
    """

    as_of: datetime
    lookback_days: float = 30

    # Applications, by experience score (0 to 100) and response time in milliseconds.
    score_health: ThresholdClassifier = ThresholdClassifier(
        "<", ((50, "CRITICAL"), (70, "DEGRADED")), "HEALTHY"
    )
    score_cause: ThresholdClassifier = ThresholdClassifier(
        "<", ((50, "High response time"), (70, "Elevated error rate")), None
    )
    healthy_score: int = 70
    response_penalty: ThresholdClassifier = ThresholdClassifier(
        ">", ((2000, 30), (1000, 15), (500, 5)), 0
    )
    error_rate_weight: float = 2
    timeout_rate_weight: float = 3
    high_timeout_rate: float = 5
    high_failure_rate: float = 10
    high_response_ms: float = 1500
    app_category: ThresholdClassifier = exact_match_classifier(
        {
            "Quorvane": "PRODUCTIVITY",
            "Brimlet": "COMMUNICATION",
            "Ostrafel": "ITSM",
            "Dellowick": "CRM",
            "Ulmqua9": "ERP",
            "Tavrelle": "FINANCE",
        },
        "OTHER",
    )

    # Network segments, by packet loss percentage.
    loss_health: ThresholdClassifier = ThresholdClassifier(
        ">", ((2, "CRITICAL"), (1, "DEGRADED")), "HEALTHY"
    )
    loss_severity: ThresholdClassifier = ThresholdClassifier(
        ">", ((2, "CRITICAL"), (1, "HIGH")), "MEDIUM"
    )
    loss_confidence: ThresholdClassifier = ThresholdClassifier(
        ">", ((3, 91.0), (2, 84.0), (1, 76.0)), 68.0
    )
    segment_advice: ThresholdClassifier = exact_match_classifier(
        {
            "CONGESTION": "Prioritise traffic or add bandwidth",
            "HARDWARE_DEGRADATION": "Replace the failing hardware",
            "LINK_SATURATION": "Move traffic to a backup circuit",
            "DUPLEX_MISMATCH": "Force full duplex on the link",
            "MTU_MISMATCH": "Lower the MTU along the path",
            "BGP_INSTABILITY": "Call the provider about unstable routes",
        },
        "Capture packets to find the cause",
    )

    # Probe interfaces and flow exporters, by bytes per sample.
    congested_peak_bytes: int = 5_000_000
    peak_latency_ms: ThresholdClassifier = ThresholdClassifier(
        ">", ((5_000_000, 45.0), (1_000_000, 20.0)), 8.0
    )
    saturated_utilization: float = 90
    congested_samples: int = 20
    interface_advice: ThresholdClassifier = exact_match_classifier(
        {
            "LINK_SATURATION": "Move traffic to a backup circuit",
            "CONGESTION": "Prioritise traffic or add bandwidth",
        },
        "Run a hardware diagnostic on the interface",
    )
    large_flow_bytes: int = 1_000_000

    # DNS responses.
    dns_failure_codes: Sequence[str] = ("NXDOMAIN", "SERVFAIL", "REFUSED", "TIMEOUT")
    suspicious_words: Sequence[str] = (
        "badactor",
        "suspicious",
        "malware",
        "c2",
        "botnet",
        "attacker",
    )
    dns_health: ThresholdClassifier = ThresholdClassifier(
        ">", ((200, "DEGRADED"), (50, "SLOW")), "HEALTHY"
    )

    # Devices and their software, by days since last seen, utilization percentage and versions per product.
    unsupported_os_versions: Sequence[str] = ("7 SP1", "8.1", "XP")
    latest_os_versions: Sequence[str] = ("11 23H2", "17.4", "14")
    checkin_risk: ThresholdClassifier = ThresholdClassifier(
        ">", ((30, "HIGH"), (7, "MEDIUM")), "LOW"
    )
    overdue_checkin_days: int = 7
    utilization_health: ThresholdClassifier = ThresholdClassifier(
        ">=", ((90, "CRITICAL"), (80, "DEGRADED")), "HEALTHY"
    )
    inventory_age_score: ThresholdClassifier = ThresholdClassifier(
        ">", ((180, 60.0), (90, 75.0)), 95.0
    )
    inventory_down_score: float = 10.0
    system_record_kind: str = "SYSTEM"
    hardware_record_kind: str = "HARDWARE"
    version_urgency: ThresholdClassifier = ThresholdClassifier(
        ">", ((5, "HIGH"), (2, "MEDIUM")), "LOW"
    )
    sprawl_versions: int = 3

    # Tickets, alerts and alarms.
    open_ticket_statuses: Sequence[str] = ("OPEN", "IN_PROGRESS")
    urgent_priorities: Sequence[str] = ("P1", "P2")
    sla_minutes: ThresholdClassifier = exact_match_classifier(
        {"P1": 60, "P2": 240, "P3": 480}, 1440
    )
    alert_rank: ThresholdClassifier = exact_match_classifier(
        {"CRITICAL": 1, "HIGH": 2, "MEDIUM": 3, "LOW": 4}, 5
    )
    alarm_label: ThresholdClassifier = ThresholdClassifier(
        ">=",
        ((5, "CRITICAL"), (4, "MAJOR"), (3, "MINOR"), (2, "WARNING")),
        "INFORMATIONAL",
    )
    alarm_priority: ThresholdClassifier = exact_match_classifier(
        {"CRITICAL": "P1", "MAJOR": "P2", "MINOR": "P3"}, "P4"
    )
    issue_severity: int = 3
    incident_severity: int = 4
    issue_trend: ThresholdClassifier = ThresholdClassifier(
        ">", ((50, "INCREASING"), (20, "STABLE")), "DECREASING"
    )

    # The scorecard, by compliance percentage and number of products with version sprawl.
    compliance_status: ThresholdClassifier = ThresholdClassifier(
        "<", ((70, "CRITICAL"), (90, "DEGRADED")), "HEALTHY"
    )
    sprawl_status: ThresholdClassifier = ThresholdClassifier(
        ">", ((5, "SPRAWL"),), "CONTROLLED"
    )

    # Employees, by annual salary.
    salary_band: ThresholdClassifier = ThresholdClassifier(
        ">=",
        (
            (180_000, "BAND_5_EXEC"),
            (120_000, "BAND_4_LEAD"),
            (80_000, "BAND_3_SENIOR"),
            (50_000, "BAND_2_MID"),
        ),
        "BAND_1_ENTRY",
    )

    # Nominal per-feed metrics for the status table. They are configured, not measured.
    nominal_quality: ThresholdClassifier = exact_match_classifier(
        {"dns_queries": 94.8}, 98.5
    )
    nominal_latency_ms: ThresholdClassifier = exact_match_classifier(
        {"dns_queries": 380}, 120
    )

    def __post_init__(self) -> None:
        as_of_utc = (
            self.as_of.astimezone(UTC)
            if self.as_of.tzinfo
            else self.as_of.replace(tzinfo=UTC)
        )
        object.__setattr__(self, "as_of", as_of_utc)

    @classmethod
    def from_overrides(
        cls, as_of: datetime, overrides: Mapping[str, Any]
    ) -> "Settings":
        """Apply parsed JSON overrides to the defaults. A classifier is given as ``{test, steps, otherwise}``."""
        unknown_keys = set(overrides) - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            as_of,
            **{
                name: ThresholdClassifier(**v) if isinstance(v, Mapping) else v
                for name, v in overrides.items()
            },
        )

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def lookback_start(self) -> datetime:
        """The start of the lookback window, ``lookback_days`` before ``as_of``."""
        return self.as_of - timedelta(days=self.lookback_days)

    @property
    def lookback_midnight(self) -> datetime:
        """The start of the lookback window, truncated to midnight UTC."""
        return datetime.combine(self.lookback_start.date(), time.min, UTC)
