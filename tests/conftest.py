import pytest

from geoconflate.session import build_session
from tests.support import get_data_folder


@pytest.fixture(scope="session", autouse=True)
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Results must not depend on the session time zone, so test with an unusual offset (UTC+05:45).
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[3]", settings)


@pytest.fixture(scope="session")
def data_dir():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return get_data_folder("sf0.001")
