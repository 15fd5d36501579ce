"""The command-line runner lists the jobs and writes one job's result as Parquet."""

from stockbook.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_list_and_run(spark, scratch_dir, capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert "profit_by_item_type" in listed and listed == sorted(available_jobs())
    out = f"{scratch_dir}/profit"
    main(["profit_by_item_type", data_dir("sf0.001"), out])
    written = spark.read.parquet(out)
    assert written.columns == ["item_type", "quantity", "revenue", "profit"] and written.count() > 0
