"""Tests for the eventlake library."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
