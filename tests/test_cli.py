"""The command line drives the same jobs."""

import contextlib
import io

from farebox.__main__ import main
from farebox.feeds import YELLOW
from farebox.sources.warehouse import Warehouse
from tests.golden import rows_of, write_file, write_golden


def test_refresh_reload_and_answer_from_the_command_line(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    wh = f"{tmp_path}/wh"
    assert main(["refresh", "--files", f"{tmp_path}/files", "--warehouse", wh]) == 0
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["answer", "monthly-average-fare", "--warehouse", wh])
    assert "10.13" in out.getvalue() and "30.0" in out.getvalue()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["alerts", "--warehouse", wh])
    assert sorted(out.getvalue().split()) == ["1", "1", "green_tripdata", "yellow_tripdata"]

    write_file(spark, f"{tmp_path}/fix", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y3",)))
    with contextlib.redirect_stdout(io.StringIO()):
        main(["reload", "--file", f"{tmp_path}/fix/{YELLOW.file_name(2023, 1)}", "--warehouse", wh,
              "--feed", "yellow", "--month", "2023-01"])
    gold = Warehouse(spark, wh).read_gold()
    assert gold.where("pickup_date = DATE'2023-01-16'").count() == 0
    assert main(["compact", "--warehouse", wh, "--feed", "yellow"]) == 0
    assert Warehouse(spark, wh).read_bronze(YELLOW).count() == 8


def test_stream_command_processes_new_files_once(spark, tmp_path):
    from farebox.feeds import GREEN
    from tests.golden import EXPECTED_GOLD

    inbox_y, inbox_g = f"{tmp_path}/in/yellow", f"{tmp_path}/in/green"
    args = ["stream", "rollup", "--inbox", f"yellow={inbox_y}", "--inbox", f"green={inbox_g}",
            "--output", f"{tmp_path}/gold", "--checkpoint", f"{tmp_path}/ckpt"]
    for months in (((2023, 1), (2023, 2)), ((2023, 3), (2023, 4), (2023, 5))):
        for m in months:
            write_file(spark, inbox_y, YELLOW, m, rows_of(YELLOW, m))
            write_file(spark, inbox_g, GREEN, m, rows_of(GREEN, m))
        assert main(args) == 0
    assert spark.read.parquet(f"{tmp_path}/gold").count() == len(EXPECTED_GOLD)
