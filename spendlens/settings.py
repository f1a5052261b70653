"""Check and policy settings with their defaults."""

from __future__ import annotations

from dataclasses import dataclass

# Label key whose value names the VM a billing line belongs to.
RESOURCE_LABEL_KEY = "goog-compute-instance-name"

# Label key that carries the team for cost allocation.
TEAM_LABEL_KEY = "team"

# Tags that protect an instance from automated actions, checked in this order.
PROTECTED_TAGS = ("production", "prod", "critical")

# Environment label values that also protect an instance.
PRODUCTION_ENV_VALUES = ("prod", "production")

# Zone assumed when a resource id names no zone.
DEFAULT_ZONE = "us-central1-a"

# Actions a remediation link may carry.
ACTIONS = ("stop", "snapshot", "ignore")


@dataclass(frozen=True)
class Settings:
    """Knobs of the hourly check and of remediation policy.

    budget_limit and alert_fraction apply to series without a budget row.
    """

    budget_limit: float = 100.0
    alert_fraction: float = 0.75
    z_threshold: float = 2.5
    baseline_rows: int = 7
    min_baseline_rows: int = 3
    baseline_days: int = 30
    min_weekday_samples: int = 2
    confirmation_threshold: float = 100.0
    actions_per_hour: int = 3
    dry_run: bool = True
    grant_ttl_hours: int = 4
    contributors: int = 5
    protected_tags: tuple[str, ...] = PROTECTED_TAGS
    default_zone: str = DEFAULT_ZONE
    resource_label_key: str = RESOURCE_LABEL_KEY
