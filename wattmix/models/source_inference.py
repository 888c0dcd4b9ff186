"""Nearest-centroid classification of a unit's source from its generation profile.

Features describe the shape of a unit's typical day, independent of its size. The model is built
from sums, so a leave-one-plant-out model is obtained by subtracting that plant's units. This keeps
a plant's own labels from leaking into its predictions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
)

from wattmix.functions.dates import day_of
from wattmix.operators.readings import INSTANT, add_source
from wattmix.sources.scratch import materialize

# Expressions summed per unit and day.
_DAILY_SUMS = {
    "readings": "1",
    "idle": "int(mw = 0)",
    "energy": "mw",
    "squares": "mw * mw",
    "at_midnight": f"mw * cos(hour({INSTANT}) * pi() / 12)",
    "at_dawn": f"mw * sin(hour({INSTANT}) * pi() / 12)",
}
# Features derived from the sums for days with output. A unit's features are the medians over its days.
_DAILY_FEATURES = {
    "idle_share": "idle / readings",
    "swing": "ln(sqrt(greatest(squares / energy * readings / energy - 1, 0)) + 0.002)",
    "night_lean": "at_midnight / energy",
    "morning_lean": "at_dawn / energy",
}
# Prevents a feature with near-zero within-source variance from dominating the distance.
_MIN_VARIANCE = 1e-4


def _build_unit_features(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each unit's plant, features and most frequent known source, breaking ties by code point."""
    daily_sums = (
        add_source(readings, labels, unlisted=None)
        .groupBy("unit_id", "plant_id", "source", day_of(INSTANT).alias("day"))
        .agg(*[expr(f"sum({sql}) AS {name}") for name, sql in _DAILY_SUMS.items()])
    )
    daily_sums = materialize(daily_sums, "unit-days")
    plant_id = F.min("plant_id").alias("plant_id")
    medians = [
        expr(f"zeroifnull(median(if(energy > 0, {sql}, NULL))) AS {name}")
        for name, sql in _DAILY_FEATURES.items()
    ]
    features = (
        daily_sums.groupBy("unit_id", "day")
        .agg(plant_id, *[F.sum(name).alias(name) for name in _DAILY_SUMS])
        .groupBy("unit_id")
        .agg(plant_id, *medians)
    )
    known_sources = (
        daily_sums.dropna(subset="source")
        .groupBy("unit_id", "source")
        .agg(F.sum("readings").alias("votes"))
        .groupBy("unit_id")
        .agg(expr("min_by(source, (-votes, source)) AS known_source"))
    )
    return features.join(known_sources, "unit_id", "left")


def _fit_leave_one_plant_out(units: DataFrame) -> DataFrame:
    """Per plant and ``candidate`` source, fit feature means and pooled variances on the other plants."""
    sum_exprs = {"units": "1"}
    for name in _DAILY_FEATURES:
        sum_exprs |= {f"{name}_sum": name, f"{name}_squares": f"{name} * {name}"}
    sums_struct = struct(
        *[expr(f"sum({sql}) AS {name}") for name, sql in sum_exprs.items()]
    )
    labelled = units.dropna(subset="known_source").withColumnRenamed(
        "known_source", "candidate"
    )
    source_totals = labelled.groupBy("candidate").agg(sums_struct.alias("total"))
    plant_totals = labelled.groupBy("plant_id", "candidate").agg(
        sums_struct.alias("own")
    )
    training = (
        units.select("plant_id")
        .distinct()
        .withColumn("sources", source_totals.agg(collect_list(struct("*"))).scalar())
        .select("plant_id", inline("sources"))
        .join(plant_totals, ["plant_id", "candidate"], "left")
        .withColumns(
            {name: expr(f"total.{name} - zeroifnull(own.{name})") for name in sum_exprs}
        )
        .filter(col("units") > 0)
    )
    plant_window = Window.partitionBy("plant_id")
    parameters = []
    for name in _DAILY_FEATURES:
        scatter = expr(f"{name}_squares - {name}_sum * {name}_sum / units")
        variance = (
            F.sum(scatter).over(plant_window) / F.sum("units").over(plant_window)
            + _MIN_VARIANCE
        )
        parameters += [
            expr(f"{name}_sum / units AS {name}_mean"),
            variance.alias(f"{name}_var"),
        ]
    return training.select("plant_id", "candidate", *parameters)


def infer_sources(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each unit's ``predicted_source`` and, if its plant types map to one, ``known_source``."""
    units = materialize(_build_unit_features(readings, labels), "units")
    models = materialize(_fit_leave_one_plant_out(units), "plant-models")
    distance = " + ".join(
        f"pow({name} - {name}_mean, 2) / {name}_var" for name in _DAILY_FEATURES
    )
    # If only one plant is labelled, its model has no training data and needs a fallback.
    fallback_source = units.agg(F.min("known_source")).scalar()
    return (
        units.join(models, "plant_id", "left")
        .groupBy("unit_id", "known_source")
        .agg(expr(f"min_by(candidate, ({distance}, candidate)) AS predicted_source"))
        .withColumn("predicted_source", coalesce("predicted_source", fallback_source))
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled units and the fraction predicted correctly."""
    is_correct = col("predicted_source") == col("known_source")
    return predictions.agg(
        count("known_source").alias("labelled_units"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
