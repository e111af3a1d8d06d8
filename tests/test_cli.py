"""Tests for the CLI's help output and required arguments."""

import json

import pytest

from tenderlens.cli import JOBS, main


def test_every_job_has_docstring_and_is_listed_in_help(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__doc__ and name in help_text for name, job in JOBS.items())


def test_manifest_changes_requires_since_argument(capsys):
    with pytest.raises(SystemExit):
        main(["manifest_changes", "data"])
    assert "required: --since" in capsys.readouterr().err
