"""Configuration for a pipeline run."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class RunSettings:
    """Business parameters for a single run.

    Attributes:
        run_date: Reference date for ages, staleness and future birth date checks.
        home_partner: The loyalty programme's own airline (case-insensitive).
        lenient: Do not quarantine rows whose only validation failure is a null code. They are
            also excluded from the clean output, so they are silently dropped. Intended for
            reconciliation with systems that behave this way.
    """

    run_date: date = field(default_factory=date.today)
    home_partner: str = "HomeAir"
    lenient: bool = False
