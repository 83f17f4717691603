"""The job table: every entry takes (spark, data_dir) and is documented."""

from __future__ import annotations

import inspect

from tessera.jobs import JOBS


def test_job_signatures_and_docs():
    assert len(JOBS) >= 75
    for name, fn in JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"], name
        assert (inspect.getdoc(fn) or "").strip(), name
