"""Shared test utilities: row builders, an edge-case dataset, comparison helpers and brute-force reference jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
