"""L2-regularised logistic regression on binary term features, fitted to convergence.

MLlib's solver holds all weights in one vector and rescales features to unit variance. With a
penalty on the unscaled weights, rare terms then worsen the conditioning as the corpus grows. Here
the weights are a table and the features stay unscaled, so the number of steps depends on the
penalty rather than the corpus: about 7 for 0.1, 16 for 0.01 and 40 for 0.001.
"""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.sentiment.corpus import CLASS_NAMES
from ledgerlex.operators.sentiment.descent import DescentOptimizer, select_model_weights

# Stop once the gradient norm guarantees that a step started within this distance of the optimum.
TOLERANCE = 1e-3
MAX_STEPS = 1000


def fit_logistic(examples: DataFrame, penalties: Sequence[float]) -> list[DataFrame]:
    """Fit one weight table per positive penalty on the output of ``build_example_table``."""
    class_sizes = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    for name, size in zip(CLASS_NAMES, class_sizes):
        if size == 0:
            raise ValueError(
                f"Cannot fit a classifier: the class '{name}' has no training row."
            )

    with closing(DescentOptimizer(examples, penalties)) as optimizer:
        for _ in range(MAX_STEPS):
            if all(
                norm <= TOLERANCE * penalty
                for norm, penalty in zip(optimizer.step(), penalties)
            ):
                return [
                    select_model_weights(optimizer.state, i)
                    for i in range(len(penalties))
                ]
    raise RuntimeError(f"Logistic regression did not converge in {MAX_STEPS} steps.")
