"""End-to-end tests for the command-line interface."""

import pytest

from ledgerlex.cli import main
from ledgerlex.plans.catalog import QUERIES
from ledgerlex.sources import schemas
from ledgerlex.sources.batch_table import BatchTable
from tests.support.compare import assert_same_rows


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _description in lines] == list(QUERIES)


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "anywhere"])
    assert "invalid choice" in capsys.readouterr().err


def test_query_writes_parquet_output(spark, data_dir, tmp_path, run):
    main(["query", "review_split_sizes", data_dir, "--output", f"{tmp_path}/sizes"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/sizes"), run(QUERIES["review_split_sizes"])
    )


def test_train_then_predict(spark, data_dir, tmp_path, run, capsys):
    main(["train-sentiment", data_dir, str(tmp_path)])
    assert "weighted avg" in capsys.readouterr().out
    spark.read.parquet(f"{data_dir}/reviews.parquet").filter(
        "split = 'new'"
    ).write.parquet(f"{tmp_path}/new")
    path_args = (
        f"{tmp_path}/model",
        f"{tmp_path}/new",
        "--output",
        f"{tmp_path}/labelled",
    )
    main(["predict-sentiment", data_dir, *path_args])
    predictions_df = spark.read.parquet(f"{tmp_path}/labelled")
    assert_same_rows(predictions_df, run(QUERIES["predict_sentiment_job"]))


def test_ingest_resumes_without_duplicates(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for order_id in "AB":
        (tmp_path / "inbox" / f"{order_id}.csv").write_text(
            f"header\n{order_id},u,P\nA,u,P\n"
        )
        main(["ingest-orders", f"{tmp_path}/inbox", f"{tmp_path}/orders"])
    orders_df = BatchTable(spark, f"{tmp_path}/orders", schemas.CLEAN_ORDERS).read()
    assert_same_rows(orders_df.select("order_id"), [("A",), ("B",)])
