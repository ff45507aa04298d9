"""Experiment configuration and the column names shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

from liftline.functions.params import string_param

USER_COL = "user_pseudo_id"
VERSION_COL = "test_version"
TIMESTAMP_COL = "event_timestamp"


@dataclass(frozen=True)
class Experiment:
    """A/B test configuration: the exposure and conversion events and the two versions to compare.

    Result columns ending in ``_a`` describe the control and those ending in ``_b`` the
    treatment. ``start_date`` is the first ``event_date`` of the test; earlier days supply
    covariates. ``alpha`` is the significance level.

    The ``is_*`` properties are predicates on ``event_name``, ``test_version`` or ``event_date``.
    """

    view_event: str = "page_view"
    conversion_event: str = "purchase_click"
    version_key: str = "test_version"
    control: str = "Version A"
    treatment: str = "Version B"
    start_date: str = "20250310"
    alpha: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.alpha < 1:
            raise ValueError(f"alpha must lie between 0 and 1, got {self.alpha}")
        if self.control == self.treatment:
            raise ValueError("control and treatment must be different versions")
        if self.view_event == self.conversion_event:
            raise ValueError("view_event and conversion_event must be different events")

    @property
    def arms(self) -> list[str]:
        return [self.control, self.treatment]

    @property
    def version(self) -> Column:
        """The test version of a nested event, or null if missing."""
        return string_param(self.version_key)

    @property
    def is_view(self) -> Column:
        return col("event_name") == self.view_event

    @property
    def is_click(self) -> Column:
        return col("event_name") == self.conversion_event

    @property
    def is_view_or_click(self) -> Column:
        return col("event_name").isin(self.view_event, self.conversion_event)

    @property
    def is_control(self) -> Column:
        return col(VERSION_COL) == self.control

    @property
    def is_treatment(self) -> Column:
        return col(VERSION_COL) == self.treatment

    @property
    def is_arm(self) -> Column:
        return col(VERSION_COL).isin(self.arms)

    @property
    def is_before_start(self) -> Column:
        return col("event_date") < self.start_date

    def is_significant(self, p_value: Column) -> Column:
        """Return whether the p-value is below the significance level; false if it is null."""
        return coalesce(p_value < self.alpha, lit(False))


DEFAULT_EXPERIMENT = Experiment()
