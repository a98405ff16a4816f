"""Test helpers: synthetic tables, brute-force reference statistics and result assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
