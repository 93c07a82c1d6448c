"""Shared storage for intermediate results that all executors can reach and that outlives them."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.session import is_local_mode, with_setting
from ledgerlex.sources.files import write_and_reload
from ledgerlex.sources.filesystem import make_temporary_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_RELEASE_SHUFFLES_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder named in ``spark.checkpoint.dir``.

    Only a single-process session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="ledgerlex-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted on application exit."""
    return make_temporary_folder(spark, shared_folder(spark), prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as Parquet, which is smaller and gives accurate size statistics."""
    return write_and_reload(
        df, f"{create_scratch_folder(df.sparkSession, 'staged')}/table"
    )


def stage_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Like ``stage_as_parquet``, but let Spark clean up obsolete shuffle files after the write.

    Spark otherwise keeps them until garbage collection triggers a cleanup, so a job with several
    large steps would need disk space for all of its shuffles at once.
    """
    with with_setting(df.sparkSession, _RELEASE_SHUFFLES_SETTING, "true"):
        return stage_as_parquet(df)
