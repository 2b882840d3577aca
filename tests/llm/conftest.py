import pytest

from tests.llm.corpus import uses_python_udf
from tests.plans import spy_on_parquet_writes


@pytest.fixture
def built_in_functions_only(monkeypatch) -> None:
    """Fail if any intermediate table written during the test uses a Python UDF."""

    def assert_no_python_udf(df) -> None:
        assert not uses_python_udf(df)

    spy_on_parquet_writes(monkeypatch, assert_no_python_udf)
