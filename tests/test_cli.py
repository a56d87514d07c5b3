"""The command line reports success and failure through its exit status."""

import tempfile

from conftest import data_root
from ledgerflow import cli


def test_checkpoint_fails_when_a_rule_fails():
    assert cli.main(["checkpoint", data_root("sf0.001")]) == 1


def test_load_succeeds_and_usage_errors():
    assert cli.main(["load", data_root("sf0.001"), tempfile.mkdtemp(prefix="cli-")]) == 0
    assert cli.main(["unknown"]) == 2
