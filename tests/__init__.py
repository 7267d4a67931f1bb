"""Library test suite. Set ``TEST_DATA_DIR`` to the directory containing the sample datasets."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
