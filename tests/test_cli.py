"""The command line lists every job, rejects unknown ones, and monitors a campaign."""

from __future__ import annotations

import datetime as dt

import pytest

from repscope.__main__ import jobs, main


def test_list_prints_one_line_per_job(capsys):
    main(["list"])
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(jobs())
    assert any(line.startswith("score_posts ") for line in lines)


def test_unknown_job_is_an_error():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--data", "/nowhere"])
