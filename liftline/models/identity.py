"""Identity resolution: group browsers into persons through shared logins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    flatten,
    lit,
    nullif,
    size,
    when,
)

from liftline import storage
from liftline.experiment import DEFAULT_EXPERIMENT, USER_COL, VERSION_COL, Experiment
from liftline.operators.components import connected_components
from liftline.operators.significance import with_two_by_two_test, with_verdict
from liftline.operators.skew import prepare_for_skew_join


def stitch_identities(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Return one row per browser with its person's ID, browser count, version count and conversion flag.

    The person ID is the smallest of that person's browser IDs.
    """
    browsers = _summarise_browsers(events, experiment)
    persons = _aggregate_persons(browsers).select(
        "component",
        "person_id",
        "browsers",
        size("versions").alias("versions_seen"),
        "person_converted",
    )
    return (
        browsers.select(USER_COL, "component")
        .join(prepare_for_skew_join(persons), "component")
        .drop("component")
    )


def run_person_conversion_test(
    events: DataFrame, experiment: Experiment = DEFAULT_EXPERIMENT
) -> DataFrame:
    """Run the conversion test on persons exposed to only one arm across all their browsers.

    The test is at person level because one person's browsers are not independent. Persons exposed to
    multiple versions are excluded from both arms and counted in ``mixed_persons``. Returns one row.
    """
    persons = _aggregate_persons(_summarise_browsers(events, experiment))
    in_arm_a, in_arm_b = (
        col("versions") == lit([version]) for version in experiment.arms
    )
    count_conditions = {
        "persons_a": in_arm_a,
        "conversions_a": in_arm_a & col("person_converted"),
        "persons_b": in_arm_b,
        "conversions_b": in_arm_b & col("person_converted"),
    }
    counts = persons.agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        count_if(size("versions") > 1).alias("mixed_persons"),
    )
    return with_verdict(
        with_two_by_two_test(counts, list(count_conditions)), experiment
    )


def _summarise_browsers(events: DataFrame, experiment: Experiment) -> DataFrame:
    """Return one row per browser with its viewed ``versions``, ``clicked`` flag and connected ``component``."""
    login = nullif("user_id", lit(""))
    browser_activity = storage.checkpoint(
        events.filter(col(USER_COL).isNotNull())
        .groupBy(
            USER_COL,
            login.alias("login"),
            when(experiment.is_view, experiment.version).alias(VERSION_COL),
        )
        .agg(
            F.max(experiment.is_click & experiment.version.isNotNull()).alias("clicked")
        )
    )
    browser_node = concat(lit("b"), USER_COL)
    login_node = concat(lit("l"), "login")
    edges = browser_activity.filter(col("login").isNotNull()).select(
        browser_node.alias("a"), login_node.alias("b")
    )
    return (
        browser_activity.groupBy(USER_COL)
        .agg(
            collect_set(VERSION_COL).alias("versions"),
            F.max("clicked").alias("clicked"),
        )
        .join(connected_components(edges), browser_node == col("node"), "left")
        .withColumn("component", coalesce("component", browser_node))
    )


def _aggregate_persons(browsers: DataFrame) -> DataFrame:
    # collect_set stays small: there are few distinct version sets, even if a shared demo login links many browsers.
    return browsers.groupBy("component").agg(
        F.min(USER_COL).alias("person_id"),
        count("*").alias("browsers"),
        array_distinct(flatten(collect_set("versions"))).alias("versions"),
        F.max("clicked").alias("person_converted"),
    )
