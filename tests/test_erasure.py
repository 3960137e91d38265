"""Tests that user erasure modifies only affected data, removes it completely, and recovers from interruption."""

import pytest

from reelvotes import cli
from reelvotes.schemas import RATINGS_SCHEMA
from reelvotes.workspace import create_temp_database

RETAINED_RATINGS = [(1, 10, 5, 0), (1, 10, 5, 0), (None, 11, 5, 0), (2, 12, 3, 0)]
ERASED_RATINGS = [(777, 10, 5, 0), (777, 10, 5, 0), (777, 11, 1, 0), (777, 12, None, 0)]


def test_erase_users_cli_requires_user_argument(capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(["job", "erase-users", "site", "layouts"])
    assert "--user" in capsys.readouterr().err
