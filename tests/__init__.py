"""Test suite for the library. All events, people and files are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
