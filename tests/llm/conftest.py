import pytest

from playstats.llm.corpus import prepare_session


@pytest.fixture(scope="package")
def spark(spark):
    return prepare_session(spark.newSession())
