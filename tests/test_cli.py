import logging
import re

import pytest

from shelfcast import cli
from shelfcast.functions.costs import Costs
from shelfcast.plans import what_if
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", cli.JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0
    assert "data_dir" in capsys.readouterr().out


def test_options_are_passed_to_job(spark, awkward, tmp_path):
    output_path = f"{tmp_path}/scores"
    options = ["--margin", "0.4", "--item", "NA"]
    cli.main(["what_if_item_scorecard", awkward, *options, "--save", output_path])
    expected = what_if.what_if_item_scorecard(spark, awkward, Costs(margin=0.4), "NA")
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_jobs_can_be_chained_through_output_dir(spark, awkward, tmp_path, capsys):
    cli.main(
        [
            "trailing_quantile_forecast",
            awkward,
            "--output-dir",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    cli.main(
        ["backtest_report", str(tmp_path), "--policies", "bold=pred_q90", "pred_q50"]
    )
    first_column = re.findall(r"^\|(\w+)", capsys.readouterr().out, re.MULTILINE)
    assert first_column[-3:] == ["policy", "bold", "pred_q50"]


def test_missing_table_exits_with_message_and_no_traceback(spark, tmp_path):
    with pytest.raises(SystemExit, match="shelfcast: Can't load issued_forecasts"):
        cli.main(["backtest_report", str(tmp_path)])


def test_margin_given_as_percentage_exits_with_message(tmp_path):
    with pytest.raises(SystemExit, match="shelfcast: margin is a share"):
        cli.main(["backtest_report", str(tmp_path), "--margin", "25"])


def test_main_preserves_caller_log_level(tmp_path, caplog):
    caplog.set_level(logging.ERROR, "shelfcast")
    with pytest.raises(SystemExit):
        cli.main(["backtest_report", str(tmp_path), "--margin", "25"])
    assert logging.getLogger("shelfcast").level == logging.ERROR
