"""Markov chain population projection from observed state transitions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.scratch import checkpoint_to_shared_dir

MAX_LOCAL_LINKS = 500_000
_STEPS_PER_CHECKPOINT = 4


def flow_struct(source: Column, target: Column, weight: Column) -> Column:
    """Build a ``flows`` row as a struct, so that ``inline`` can emit several per input row."""
    return F.struct(
        source.alias("source"), target.alias("target"), weight.alias("weight")
    )


def project_population(
    flows: DataFrame, steps: Sequence[int], max_local_links: int = MAX_LOCAL_LINKS
) -> DataFrame:
    """Project a population forward and return ``step, state, population`` for each of ``steps``.

    ``flows`` has the columns ``source, target, weight``. Rows with a target count observed
    transitions, and rows with a null target give the source state's initial population (step 0).
    Every state must appear as a source. States with no outgoing transitions are absorbing.

    Chains with up to ``max_local_links`` links are computed in memory on the driver. Larger chains
    use iterative joins.
    """
    links_df = checkpoint_to_shared_dir(
        flows.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    if 0 < links_df.count() <= max_local_links:
        return _project_in_memory(links_df, steps)
    return _project_by_joins(links_df, steps)


def _project_in_memory(links_df: DataFrame, steps: Sequence[int]) -> DataFrame:
    # States may be structs, so index them by their string form. A null target maps to -1.
    def to_label(col_name: str) -> Column:
        return F.col(col_name).cast("string").alias(f"{col_name}_label")

    table = links_df.select(
        "source", "weight", to_label("source"), to_label("target")
    ).toArrow()
    source, labels = pd.factorize(table["source_label"].to_pandas())
    target = labels.get_indexer(table["target_label"].to_pandas())
    weight = table["weight"].to_numpy().astype(float)
    states = table["source"].take(np.unique(source, return_index=True)[1])

    def sum_by_state(index: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(index, values, minlength=len(labels)).astype(float)

    population = sum_by_state(source[target < 0], weight[target < 0])
    is_transition = (target >= 0) & (weight > 0)
    source = source[is_transition]
    target = target[is_transition]
    weight = weight[is_transition]
    outflow = sum_by_state(source, weight)
    probability = weight / outflow[source]
    results = []
    for step in range(max(steps) + 1):
        if step in steps:
            columns = [np.full(len(labels), step), states, population]
            results.append(pa.table(columns, names=["step", "state", "population"]))
        population = sum_by_state(
            target, population[source] * probability
        ) + population * (outflow == 0)
    return links_df.sparkSession.createDataFrame(pa.concat_tables(results))


def _project_by_joins(links_df: DataFrame, steps: Sequence[int]) -> DataFrame:
    is_transition = F.col("target").isNotNull()
    states_df = links_df.groupBy("source").agg(
        F.sum(F.when(is_transition, F.col("weight")).otherwise(0)).alias("outflow"),
        F.sum(F.when(is_transition, 0.0).otherwise(F.col("weight"))).alias(
            "population"
        ),
    )
    transitions_df = (
        links_df.where(is_transition & (F.col("weight") > 0))
        .join(states_df, "source")
        .select("source", "target", (F.col("weight") / F.col("outflow")).alias("share"))
    )
    # A zero-probability self-loop keeps a state in the result even without incoming transitions.
    self_loops_df = states_df.select(
        "source", "source", (F.col("outflow") == 0).cast("double")
    )
    probabilities_df = checkpoint_to_shared_dir(transitions_df.union(self_loops_df))

    population_df = states_df.select("source", "population")
    results = []
    for step in range(max(steps) + 1):
        if step:
            population_df = (
                probabilities_df.join(population_df, "source")
                .groupBy("target")
                .agg(F.sum(F.col("population") * F.col("share")).alias("population"))
                .withColumnRenamed("target", "source")
            )
        if step in steps or step % _STEPS_PER_CHECKPOINT == 0:
            population_df = checkpoint_to_shared_dir(population_df)
        if step in steps:
            results.append(
                population_df.select(F.lit(step).cast("long"), "source", "population")
            )
    return reduce(DataFrame.union, results).toDF("step", "state", "population")
