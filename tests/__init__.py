"""Test suite. ``TEST_DATA_DIR`` must contain the sample datasets ``sf0.001`` and ``sf0.01``."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
