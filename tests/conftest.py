import os
from pathlib import Path

import pytest

from reelkin.runtime.session import build_session
from tests import awkward
from tests.helpers import FORCE_PARTITIONING_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Any plan with a cross join fails its test.
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def split_everything(spark):
    with configured(spark, FORCE_PARTITIONING_CONF):
        yield


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def example_csv(tmp_path_factory):
    """Write a synthetic CSV dataset small enough to verify by hand. Movie 70 is not in the catalog."""
    ratings = {
        1: {10: 5.0, 20: 4.0, 30: 1.5},
        2: {10: 4.5, 30: 2.0, 40: 4.0, 50: 4.5},
        3: {10: 1.0, 20: 2.0, 30: 5.0, 60: 4.0},
        4: {20: 5.0, 50: 3.0},
        5: {20: 4.0, 40: 1.5, 60: 3.5},
        6: {10: 3, 40: 3},
        7: {70: 4.0},
    }
    files = {
        "ratings": [
            "userId,movieId,rating,timestamp",
            *[
                f"{user},{movie},{rating},1"
                for user, history in ratings.items()
                for movie, rating in history.items()
            ],
        ],
        "new_ratings": [
            "userId,movieId,rating,timestamp",
            "8,10,5.0,2",
            "8,20,5.0,2",
            "8,30,2.0,2",
            "8,40,7,2",
            "",
        ],
        "movies": [
            "movieId,title,genres",
            "10,Alpha (1995),Action|Comedy",
            '20,"Beta, ""The"" (1996)",Action',
            "30,Gamma (1997),Drama",
            "40,Delta (1998),Comedy|Drama",
            "50,Épsilon (1999),Action|Sci-Fi",
            "60,Zeta (2000),(no genres listed)",
        ],
        "cohorts": ["cohort_id,first_user_id,last_user_id", "1,1,7", "2,4,5"],
    }
    data_dir = tmp_path_factory.mktemp("example")
    for name, lines in files.items():
        (data_dir / f"{name}.csv").write_text("\n".join(lines) + "\n", "utf-8")
    return {name: str(data_dir / f"{name}.csv") for name in files}
