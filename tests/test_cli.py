import os

from lakebatch import cli
from tests.landing_fixture import write_landing


def test_gated_ingest_reports_and_fails_when_not_ready(tmp, capsys, spark):
    land = write_landing(os.path.join(tmp, "landing"))
    tgt = os.path.join(tmp, "raw")
    code = cli.main(["--env", "DEV", "ingest", "--src", land, "--tgt", tgt, "--days", "2024-02-28", "--gated"])
    out = capsys.readouterr()
    assert code == 1 and "'ready_to_process': False" in out.out
    assert not os.path.exists(tgt)


def test_plain_ingest_appends(tmp, capsys, spark):
    land = write_landing(os.path.join(tmp, "landing"))
    tgt = os.path.join(tmp, "raw")
    assert cli.main(["--env", "DEV", "ingest", "--src", land, "--tgt", tgt, "--days", "2024-02-28"]) == 0
    assert "'rows_written': 6" in capsys.readouterr().out
