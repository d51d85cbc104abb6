"""The command-line runner."""

from __future__ import annotations

from careledger.__main__ import _job_names, main
from careledger.session import RECOMMENDED
from tests.conftest import data_dir


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "outstanding_claims" in listed and "refresh" in listed
    assert set(_job_names()) <= set(listed)


def test_writes_a_job_result(spark, tmp_path):
    # the runner fills unset session settings; put the shared test session back afterwards
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED}
    try:
        out = str(tmp_path / "visits")
        assert main(["provider_visits", data_dir("sf0.001"), "--out", out]) == 0
        assert spark.read.parquet(out).count() == 4
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
