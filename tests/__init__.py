"""Test suite for beatcast."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
