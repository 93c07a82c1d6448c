"""Distributed conjugate gradient descent for logistic regression, for any vocabulary size.

Weights, gradient and search direction are columns of one table keyed by term, so they are never
collected to the driver, and saving that table is a complete checkpoint. The objective is the mean
log-loss plus ``penalty / 2`` times the sum of squared weights, excluding the intercept.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlex.functions.numbers import sigmoid
from ledgerlex.operators.lookup import Lookup, fits_broadcast, find_hot_keys
from ledgerlex.operators.sentiment.cleaning import BIAS, is_bias
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.parallelism import partition_by_id
from ledgerlex.sources.scratch import materialize, stage_as_parquet

# Candidate step sizes for the line search. Directions are scaled so that 1 is the Newton step.
_STEP_SIZES = [0.0, *(2 ** (power / 2) for power in range(-12, 7))]
_STATE_FIELDS = ("weight", "gradient", "direction")
_MIN_CURVATURE = 1e-12


def build_example_table(terms: DataFrame, key: str) -> DataFrame:
    """Materialize each labelled text's distinct terms as ``(example, label, terms)`` for reuse."""
    grouped = terms.groupBy(F.col(key).alias("example"), "label")
    return materialize(grouped.agg(F.collect_set("term").alias("terms")))


def state_schema(n_models: int = 1) -> str:
    """Return the DDL schema of ``DescentOptimizer.state``."""
    fields = [f"{field}_{i} double" for i in range(n_models) for field in _STATE_FIELDS]
    return ", ".join(["term string", *fields])


def select_model_weights(state: DataFrame, model_no: int = 0) -> DataFrame:
    """Select ``(term, weight)`` for one model from a ``DescentOptimizer.state``."""
    return state.select("term", F.col(f"weight_{model_no}").alias("weight"))


class DescentOptimizer:
    """Fits one model per penalty, sharing each pass over the output of ``build_example_table``.

    Each step scans the examples twice: to sum their errors by term, and to score the new direction.
    Example scores are reused in the next step, and the partitioned examples stay cached until
    ``close`` is called.
    """

    def __init__(self, examples: DataFrame, penalties: Sequence[float]):
        partitioned = partition_by_id(examples, "example").sortWithinPartitions(
            "example"
        )
        self._examples = partitioned.cache()
        n_examples = max(self._examples.count(), 1)
        self._occurrences = self._examples.select("example", "label", _explode_terms())
        self._models = [
            _ModelColumns(i, penalty, n_examples) for i, penalty in enumerate(penalties)
        ]
        self._is_small = self._hot_terms = None

        initial_rows = [(BIAS, *[0.0] * len(_STATE_FIELDS) * len(penalties))]
        self.state = create_small_df(
            examples.sparkSession, initial_rows, state_schema(len(penalties))
        )
        initial_scores = {model.name("weight"): F.lit(0.0) for model in self._models}
        self._scored = self._examples.withColumns(initial_scores)

    def close(self) -> None:
        """Unpersist the cached examples."""
        self._examples.unpersist()

    def restore(self, state: DataFrame) -> None:
        """Resume from a checkpointed ``state``."""
        self.state = state
        self._scored = self._examples.join(self._score(state).hint("merge"), "example")

    def step(self) -> list[float]:
        """Run one descent step and return each model's gradient norm from before the update."""
        errors = [column for model in self._models for column in model.errors]
        contributions = self._scored.select(*errors, _explode_terms())
        contributions = contributions.unionByName(self.state, allowMissingColumns=True)
        totals = [
            F.zeroifnull(F.sum(name)).alias(name)
            for name in contributions.drop("term").columns
        ]
        term_totals = stage_as_parquet(contributions.groupBy("term").agg(*totals))

        [bias] = term_totals.filter(is_bias()).collect()
        products = term_totals.agg(
            *(model.products(bias) for model in self._models)
        ).first()
        state_columns = [
            model.aim(bias, row) for model, row in zip(self._models, products)
        ]
        search_state = term_totals.select(
            "term", *(column for columns in state_columns for column in columns)
        )

        scores = self._score(search_state)
        updates = {
            model.name("weight"): model.weight + step_size * model.direction
            for model, step_size in zip(
                self._models, self._step_sizes(search_state, scores)
            )
        }
        self.state = search_state.withColumns(updates)
        self._scored = self._examples.join(
            scores.withColumns(updates).hint("merge"), "example"
        )
        return [math.sqrt(row.gradient_squared) for row in products]

    def _score(self, state: DataFrame) -> DataFrame:
        """Return each example's ``target`` and the sums of its terms' weights and directions."""
        value_columns = [
            model.name(field)
            for model in self._models
            for field in ("weight", "direction")
        ]
        lookup_df = state.select("term", *value_columns)
        if self._is_small is None:
            self._is_small = fits_broadcast(lookup_df)
            self._hot_terms = (
                None if self._is_small else find_hot_keys(self._occurrences, ["term"])
            )
        joined = Lookup(lookup_df, ["term"], self._is_small).join(
            self._occurrences, hot=self._hot_terms
        )
        sums = [F.sum(name).alias(name) for name in value_columns]
        return materialize(
            joined.groupBy("example").agg(F.max("label").alias("target"), *sums)
        )

    def _step_sizes(self, search_state: DataFrame, scores: DataFrame) -> list[float]:
        """Run a line search per model, interpolating the step size at which the slope is zero."""
        step_size = F.explode(F.lit(np.array(_STEP_SIZES))).alias("size")
        loss_df = scores.select("*", step_size).select(
            "size", *(m.loss_slope for m in self._models)
        )
        penalty_slopes = [model.penalty_slope for model in self._models]
        penalty_df = search_state.select("*", step_size).select("size", *penalty_slopes)
        slopes_df = loss_df.union(penalty_df)
        sizes, *slopes = zip(
            *sorted(slopes_df.groupBy("size").sum(*slopes_df.columns[1:]).collect())
        )
        return [float(np.interp(0.0, model_slopes, sizes)) for model_slopes in slopes]


class _ModelColumns:
    """Column expressions for one model. The term and example tables use the same column names."""

    def __init__(self, no: int, penalty: float, n_examples: int):
        self._no, self._penalty = no, penalty
        self.weight, prev_gradient, self.direction = (
            F.col(self.name(f)) for f in _STATE_FIELDS
        )
        l2_penalty = F.when(is_bias(), 0.0).otherwise(penalty)

        p = sigmoid(self.weight)
        self.errors = (
            ((p - F.col("label")) / n_examples).alias(self.name("error")),
            (p * (1 - p) / n_examples).alias(self.name("curvature")),
        )
        self._gradient = F.col(self.name("error")) + l2_penalty * self.weight
        self._change = self._gradient - prev_gradient

        trial_weight = self.weight + F.col("size") * self.direction
        slope_name = self.name("slope")
        error = sigmoid(trial_weight) - F.col("target")
        self.loss_slope = (error * self.direction / n_examples).alias(slope_name)
        self.penalty_slope = (l2_penalty * trial_weight * self.direction).alias(
            slope_name
        )

    def name(self, field: str) -> str:
        return f"{field}_{self._no}"

    def products(self, bias: Row) -> Column:
        """Return an aggregate over all terms that computes the inner products ``aim`` needs."""
        share, scaled = self._precondition(bias)
        return F.struct(
            F.sum(self._gradient**2).alias("gradient_squared"),
            F.sum(scaled * share).alias("scaled_share"),
            F.sum(scaled * self._change).alias("scaled_change"),
            F.sum(self.direction * self._change).alias("direction_change"),
        )

    def aim(self, bias: Row, products: Row) -> list[Column]:
        """Return state columns with the next search direction (Hestenes-Stiefel with restarts)."""
        error, curvature = self._of_bias(bias)
        scaled_bias = error / curvature - products.scaled_share
        numerator = products.scaled_change + scaled_bias * (
            error - bias[self.name("gradient")]
        )
        denominator = products.direction_change
        beta = numerator / denominator if numerator > 0 and denominator > 0 else 0.0
        scaled = F.when(is_bias(), scaled_bias).otherwise(self._precondition(bias)[1])
        state = self.weight, self._gradient, beta * self.direction - scaled
        return [
            column.alias(self.name(field))
            for column, field in zip(state, _STATE_FIELDS)
        ]

    def _precondition(self, bias: Row) -> tuple[Column, Column]:
        """Return a term's share of the examples and its Newton step, assuming independent terms."""
        bias_error, bias_curvature = self._of_bias(bias)
        curvature = F.col(self.name("curvature"))
        share = curvature / bias_curvature
        centred_gradient = self._gradient - share * bias_error
        return share, centred_gradient / (curvature * (1 - share) + self._penalty)

    def _of_bias(self, bias: Row) -> tuple[float, float]:
        return bias[self.name("error")], max(
            bias[self.name("curvature")], _MIN_CURVATURE
        )


def _explode_terms() -> Column:
    return F.explode("terms").alias("term")
