"""The command-line runner lists the jobs and writes a report."""

from paylens import __main__ as cli
from paylens.session import new_work_dir
from tests.conftest import data_dir


def test_list_and_run(spark, capsys):
    cli.main(["--list"])
    names = capsys.readouterr().out.split()
    assert "hourly_metrics" in names and "ingest_messages_batch" in names
    out = new_work_dir(spark, "t-cli")
    cli.main(["top_users", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == 10
