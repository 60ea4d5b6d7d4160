"""The command-line runner."""

from __future__ import annotations

import pytest

from tidemark.__main__ import find_job
from tidemark.session import run_dir


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")


def test_a_failed_gate_fails_the_load_job(spark, tiny):
    import pytest

    from tidemark.plans.loads import QualityGateFailed, load_interval

    with pytest.raises(QualityGateFailed, match="ompleteness"):
        load_interval(spark, tiny)
