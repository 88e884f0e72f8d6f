"""Run settings, their defaults, and loading from a TOML file."""

import calendar
import hashlib
import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path

from pyspark.sql.types import DoubleType, StringType

from coverlift.lines import MAJOR_PRODUCTS
from coverlift.sources.schemas import MODEL_DATA

NON_FEATURE_COLUMNS = ("owner_ssn", "target", "ntl_rider_dbr")
FEATURES = tuple(name for name in MODEL_DATA.names if name not in NON_FEATURE_COLUMNS)
CATEGORICAL_FEATURES = tuple(
    name for name in FEATURES if MODEL_DATA[name].dataType == StringType()
)
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)
CONTINUOUS_FEATURES = tuple(
    name
    for name in FEATURES
    if name == "age" or MODEL_DATA[name].dataType == DoubleType()
)

RISK_STRATEGIES = ("lowest", "latest")


def digest(settings: object) -> str:
    """Return a short hash that identifies the settings."""
    return hashlib.sha256(repr(settings).encode()).hexdigest()[:8]


@dataclass(frozen=True)
class CohortSettings:
    """Cohort definition: eligibility rules, snapshot date and target product.

    Attributes:
        snapshot: The date on which holdings and features are observed.
        target: The product line whose purchase is predicted.
        history_floor: Policies issued before this date are used only for the owner's profile.
        lookback_years: An owner must have made a purchase within this many years to be eligible.
        outcome_years: A purchase within this many years after the snapshot sets the label.
        quiet_years: Owners whose last purchase falls within this many years are excluded.
        require_planning_record: Whether to exclude owners without a financial planning record. The
            record may postdate the snapshot, so requiring it causes data leakage.
        risk_pick: Which of an owner's risk classes to use: the alphabetically ``lowest`` or that of
            the ``latest`` policy.
        profile_as_of_snapshot: Whether to ignore undated policies and those issued after the
            snapshot when deriving the owner's age and income.
    """

    snapshot: date = date(2022, 1, 1)
    target: str = "dis_inc"
    history_floor: date = date(2010, 1, 1)
    lookback_years: int = 6
    outcome_years: int = 1
    quiet_years: float = 0.25
    require_planning_record: bool = True
    risk_pick: str = "lowest"
    profile_as_of_snapshot: bool = False

    def __post_init__(self) -> None:
        if self.target not in MAJOR_PRODUCTS:
            raise ValueError(
                f"target must be one of {MAJOR_PRODUCTS}, not {self.target!r}"
            )
        if self.risk_pick not in RISK_STRATEGIES:
            raise ValueError(
                f"risk_pick must be one of {RISK_STRATEGIES}, not {self.risk_pick!r}"
            )

    @classmethod
    def from_notes(cls, values: dict) -> "CohortSettings":
        """Create settings from a saved table's metadata, which stores dates as ISO strings."""
        dates = {
            name: date.fromisoformat(values[name])
            for name in ("snapshot", "history_floor")
        }
        return cls(**values | dates)

    @property
    def previous_snapshot(self) -> date:
        """The snapshot date one outcome period earlier, whose labels are complete by the current snapshot."""
        year = self.snapshot.year - self.outcome_years
        month = self.snapshot.month
        return date(
            year, month, min(self.snapshot.day, calendar.monthrange(year, month)[1])
        )

    @property
    def rules_name(self) -> str:
        """A directory name derived from all settings except the snapshot date."""
        return f"{self.target}-{digest(replace(self, snapshot=date.min))}"


@dataclass(frozen=True)
class SplitSettings:
    """The fractions of owners held out for validation and testing.

    By default, the test set is 20% of owners and the validation set is a third of the remainder.
    """

    test_share: float = 1 / 5
    validation_share: float = 4 / 15
    seed: int = 3

    def __post_init__(self) -> None:
        holdout_shares = (self.test_share, self.validation_share)
        if min(holdout_shares) < 0 or sum(holdout_shares) >= 1:
            raise ValueError(
                "held-out shares must not be negative and must leave training rows"
            )


@dataclass(frozen=True)
class ModelSettings:
    """A named configuration of the gradient-boosted tree classifier.

    Attributes:
        rounds: The number of trees.
        feature_share: The fraction of features considered at each split.
        min_split_gain: The minimum gain required to split a node, in units of twice the summed log loss.
        min_child_weight: The minimum sum of p(1 - p) over the rows of a leaf.
    """

    name: str
    rounds: int
    max_depth: int
    learning_rate: float
    feature_share: float = 1.0
    min_split_gain: float = 0.0
    min_child_weight: float = 1.0
    features: tuple[str, ...] = FEATURES
    split: SplitSettings = SplitSettings()
    seed: int = 3

    @classmethod
    def from_dict(cls, values: dict) -> "ModelSettings":
        """Create settings from a plain dict, such as a TOML table or a saved model's metadata."""
        features = tuple(values.get("features", FEATURES))
        split = SplitSettings(**values.get("split", {}))
        return cls(**{**values, "features": features, "split": split})


VERSION_1 = ModelSettings(
    "Version 1",
    rounds=100,
    max_depth=6,
    learning_rate=0.1,
    feature_share=0.6,
    min_split_gain=4,
    min_child_weight=1,
)
VERSION_2 = ModelSettings(
    "Version 2",
    rounds=150,
    max_depth=3,
    learning_rate=0.05,
    feature_share=0.5,
    min_split_gain=6,
    min_child_weight=2,
)

DEFAULT_COHORT = CohortSettings()
DEFAULT_SPLIT = SplitSettings()
DEFAULT_MODELS = (VERSION_1, VERSION_2)


@dataclass(frozen=True)
class RunSettings:
    """Configuration for a full pipeline run.

    Attributes:
        strict: Whether a failed code validation check aborts the run instead of only being reported.
        table_format: ``csv`` or ``parquet`` for the cleaned tables and the model table. Parquet
            is much smaller and faster; CSV is for consumers outside Spark.
    """

    cohort: CohortSettings = DEFAULT_COHORT
    models: tuple[ModelSettings, ...] = DEFAULT_MODELS
    strict: bool = False
    table_format: str = "csv"

    @classmethod
    def from_toml(cls, path: str) -> "RunSettings":
        """Load settings from a local TOML file, using defaults for missing keys."""
        values = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        cohort = CohortSettings(**values.get("cohort", {}))
        models = (
            tuple(map(ModelSettings.from_dict, values.get("models", ())))
            or DEFAULT_MODELS
        )
        return cls(**{**values, "cohort": cohort, "models": models})


DEFAULT_RUN = RunSettings()
