import pytest

from playstats.session import build_session
from playstats.sources.folder_warehouse import FolderWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    # Tests run many small queries, which finish sooner with only the JVM's C1 compiler.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}"
    settings = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": java_options,
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
        # Fail on an accidental cross join anywhere in a job.
        "spark.sql.crossJoin.enabled": "false",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, str(tmp_path / "warehouse"))
