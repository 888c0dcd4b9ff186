"""Analysis jobs that write multiple tables: backtests, samples, outliers and clusters."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattmix.models import clustering, outliers
from wattmix.operators import estimates
from wattmix.sources.storage import table_path, write_table

log = logging.getLogger(__name__)


def _publish(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    return write_table(df, table_path(output_dir, table_name)).read()


def publish_backtest(
    predictions: DataFrame, score_fn: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    """Write held-out ``predictions`` and their one-row ``score``, and return the predictions."""
    predictions = _publish(predictions, output_dir, "predictions")
    log.info(
        "Held-out score: %s",
        _publish(score_fn(predictions), output_dir, "score").first().asDict(),
    )
    return predictions


def publish_sample(facts: DataFrame, output_dir: str, seed: int = 0) -> DataFrame:
    """Write a weighted, stratified ``fact_sample`` and return the estimated generation mix."""
    rates = _publish(estimates.sampling_rates(facts), output_dir, "sampling_rates")
    sample = _publish(
        estimates.weighted_sample(facts, rates, seed), output_dir, "fact_sample"
    )
    return estimates.estimate_mix(sample, rates)


def publish_outliers(facts: DataFrame, output_dir: str) -> DataFrame:
    """Write the per-plant ``clipping_summary`` and ``removed_facts``, and return the summary."""
    summary = _publish(outliers.clip_outliers(facts), output_dir, "clipping_summary")
    write_table(
        outliers.get_outlier_facts(facts, summary),
        table_path(output_dir, "removed_facts"),
    )
    return summary


def publish_clusters(
    facts: DataFrame, output_dir: str, num_clusters: int = 6
) -> DataFrame:
    """Write ``seasonal_profiles`` and ``cluster_centres``, and return each plant's cluster."""
    profiles = _publish(
        clustering.seasonal_profiles(facts), output_dir, "seasonal_profiles"
    )
    assignments = clustering.assign_clusters(profiles, num_clusters)
    centroids = _publish(
        clustering.compute_centroids(assignments), output_dir, "cluster_centres"
    )
    return clustering.describe_members(assignments, centroids)
