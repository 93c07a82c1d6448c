"""A resumable training loop that checkpoints and evaluates the model after each epoch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.operators.sentiment.metrics import (
    classification_metrics,
    flag_best_candidate,
)
from ledgerlex.sources.batch_table import BatchTable

_HISTORY_SCHEMA = (
    "epoch_no int, n bigint, accuracy double, weighted_f1 double, log_loss double"
)


class TrainingRun:
    """Stores the checkpoint tables and evaluation metrics of one training run under ``path``.

    An epoch is complete once its metrics are written, which happens after its checkpoint. Each
    epoch starts from the stored checkpoint, so a resumed run matches an uninterrupted one.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint_schema: str):
        self._checkpoints = BatchTable(spark, f"{path}/checkpoints", checkpoint_schema)
        self._history = BatchTable(spark, f"{path}/history", _HISTORY_SCHEMA)

    def train(
        self,
        epochs: int,
        run_epoch: Callable[[int, DataFrame | None], DataFrame],
        score: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Run the remaining epochs, up to and including epoch number ``epochs``.

        ``run_epoch`` takes the epoch number and the previous checkpoint, if any, and returns the
        next checkpoint. ``score`` takes a checkpoint and returns its evaluation set predictions.
        """
        for epoch_no in range(max(self._history.last_number(), 0) + 1, epochs + 1):
            prev_checkpoint = (
                self._checkpoints.read_batch(epoch_no - 1) if epoch_no > 1 else None
            )
            self._checkpoints.write(run_epoch(epoch_no, prev_checkpoint), epoch_no)
            metrics = classification_metrics(
                score(self._checkpoints.read_batch(epoch_no))
            )
            self._history.write(
                metrics.select(F.lit(epoch_no).alias("epoch_no"), "*"), epoch_no
            )

    def conclude(self) -> tuple[DataFrame, DataFrame]:
        """Return the per-epoch metrics with an ``is_best`` flag, and the best checkpoint."""
        history = flag_best_candidate(self._history.read(), "epoch_no")
        return history, self._checkpoints.read_batch(
            history.filter("is_best").first().epoch_no
        )
