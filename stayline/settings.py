"""Audit settings and business assumptions."""

from dataclasses import dataclass

DRIVERS_PER_MEMBER = 3
MACRO_DRIVERS = 5
MAX_DRIVERS = 8
METRIC_DECIMALS = 4


@dataclass(frozen=True)
class AuditSettings:
    """Client-configurable audit settings.

    Attributes:
        threshold: minimum churn probability, in percent, for a member to be on the watchlist.
        save_rate: fraction of watchlist members that the club expects to retain by contacting them.
        months: horizon for the long-term value at risk and the recovery projection.
        test_size: fraction of each class that is held out of training.
        seed: random seed for the holdout split and fold assignment.
        drivers_per_member: number of features, out of eight, reported as drivers of each member's risk.
        macro_drivers: number of features reported as club-wide risk drivers.
    """

    threshold: float = 70.0
    save_rate: float = 0.30
    months: int = 12
    test_size: float = 0.20
    seed: int = 42
    drivers_per_member: int = DRIVERS_PER_MEMBER
    macro_drivers: int = MACRO_DRIVERS

    def __post_init__(self) -> None:
        if not 0 <= self.threshold <= 100:
            raise ValueError(
                f"threshold is a percentage from 0 to 100, got {self.threshold}"
            )
        if not 0 <= self.save_rate <= 1:
            raise ValueError(f"save_rate is a share from 0 to 1, got {self.save_rate}")
        if not 0 < self.test_size < 1:
            raise ValueError(
                f"test_size is a share strictly between 0 and 1, got {self.test_size}"
            )
        if self.months < 1:
            raise ValueError(f"months must be at least 1, got {self.months}")
        if not (
            1 <= self.drivers_per_member <= MAX_DRIVERS
            and 1 <= self.macro_drivers <= MAX_DRIVERS
        ):
            raise ValueError(
                f"both driver counts must be from 1 to {MAX_DRIVERS}, the number of features"
            )


DEFAULT_SETTINGS = AuditSettings()
