"""Configuration for a pipeline run."""

from dataclasses import dataclass
from datetime import date, datetime

# The employment types and job classes included in the jobs dataset by default.
EMPLOYMENT_TYPES = ("Permanent Exempt", "Temporary Exempt")
JOB_CLASSES = tuple("""
    1042 1043 1044 1052 1053 1054 1063 1064 1070 1071 1073 1080 9976 9978
    0931 0932 0933 0941 0942 0943 0951 0952 0953 0954 0955
    """.split())


@dataclass(frozen=True)
class Settings:
    """All parameters a run depends on, apart from its input data.

    ``run_time`` is a naive UTC datetime. No job reads the system clock, so runs are reproducible.
    An empty ``job_classes`` allows every class; an empty ``employment_types`` allows nothing.
    ``one_prior_per_waitlist`` compares each waitlist with only its minimum prior feed row.
    ``disclosures_from_pages`` makes the weekly run land fetched pages instead of the stored items.
    """

    run_time: datetime
    business_lookback_months: int = 12
    inspection_lookback_months: int = 12
    first_inspection_window_days: int = 30
    employment_types: tuple[str, ...] = EMPLOYMENT_TYPES
    job_classes: tuple[str, ...] = JOB_CLASSES
    job_url_base: str = "https://jobs.example.org"
    one_prior_per_waitlist: bool = False
    disclosures_from_pages: bool = False

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError("run_time must be UTC without a time zone attached")

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def run_label(self) -> str:
        """The label that identifies this run in its outputs. Labels sort chronologically."""
        return self.run_time.isoformat()


# The named queries use this as-of time unless other settings are passed.
DEFAULT_SETTINGS = Settings(run_time=datetime(2024, 6, 30, 11, 30))
