"""Test the CLI end to end, from source ingestion to the forecast serving table."""

from datetime import timedelta

from shelfcast.cli import main
from shelfcast.sources.tables import ParquetTable
from tests.builders import (
    make_calendar,
    day,
    loaded,
    make_price,
    make_sale,
    write_tables,
)


def test_commands_run_end_to_end(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr("shelfcast.cli.build_session", lambda: spark)
    root = str(tmp_path / "warehouse")
    source = write_tables(
        tmp_path / "source",
        calendar=make_calendar(71),
        sales_train=[make_sale(day_offset, 4) for day_offset in range(70)],
        sell_prices=[make_price(week, "2") for week in range(11)],
    )
    assert (
        main(
            [
                "backfill",
                source,
                root,
                str(day(0)),
                str(day(69)),
                "--name-prefix",
                "cli_",
            ]
        )
        == 0
    )
    assert spark.table("cli_raw.sales_train").count() == 70
    assert spark.table("cli_marts.agg_sales_daily").count() == 70
    assert main(["orders", root, "--order", "0", "1", "0"]) == 0
    assert main(["calibrate", root, "--method", "smoothing"]) == 0
    assert main(["forecast", root, "--mode", "fast", "--horizon", "7", "--strict"]) == 0
    assert main(["dashboard", root]) == 0

    serving_df = ParquetTable(spark, f"{root}/serving/forecast_vs_actual").read()
    assert dict(serving_df.groupBy("series_type").sum("revenue_usd").collect()) == {
        "Actual": 70 * 8,
        "Forecast": 7 * 8,
    }
    for audit in ("reconcile", "parity", "fanout"):
        assert main([audit, root, "--strict"]) == 0
    assert main(["check", root]) == 0
    assert main(["check", root, "--strict"]) == 1
    assert main(["refresh", source, root, str(day(70))]) == 1

    assert main(["names", root, "--name-prefix", "moved_"]) == 0
    assert spark.table("moved_intermediate.sales_with_prices").count() == 70
    prices = ParquetTable(spark, f"{root}/staging/stage_prices")
    prices.replace_slices(prices.read().limit(0), [100])
    assert [
        spark.table(f"{p}_staging.stage_prices").count() for p in ("cli", "moved")
    ] == [9, 9]
    capsys.readouterr()
    assert main(["superseded", root]) == 0
    assert (
        set(capsys.readouterr().out.splitlines())
        > set(prices.superseded_folders())
        != set()
    )


def test_stale_source_fails_strict_check(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("shelfcast.cli.build_session", lambda: spark)
    sales = [make_sale(0, 1), make_sale(0, 0, "pear")]
    prices = [make_price(0, "2")]
    source = write_tables(
        tmp_path, calendar=make_calendar(1), sales_train=sales, sell_prices=prices
    )
    command = [
        "check",
        f"{tmp_path}/warehouse",
        "--landed",
        source,
        "--strict",
        "--run-at",
    ]
    assert [
        main([*command, str(loaded(0) + timedelta(hours=age))]) for age in (72, 73)
    ] == [0, 1]
