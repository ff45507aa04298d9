"""Liftline: A/B test analysis on Apache Spark, from raw events and feedback to a verdict."""

from liftline.experiment import Experiment
from liftline.session import get_session

__all__ = ["Experiment", "get_session"]
