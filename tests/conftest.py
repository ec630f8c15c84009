import pytest
from hypothesis import HealthCheck, Phase
from hypothesis import settings as hypothesis_settings
from pyspark.sql import DataFrameWriter

from shelfmark import Warehouse, build_session, settings
from shelfmark.operators import skew
from tests.awkward import make_edge_case_tables
from tests.support import get_physical_plan, write_tables

# Each example is a whole table, so a few examples cover many cases.
hypothesis_settings.register_profile(
    "tables",
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
hypothesis_settings.load_profile("tables")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving and with implicit cross joins disabled."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session options for the duration of one test."""
    original_values = {}

    def set_options(options: dict) -> None:
        for key, value in options.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_options
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_thresholds(configure, monkeypatch):
    """Lower the skew thresholds so that small tables use the hot-key query plans."""
    monkeypatch.setattr(skew, "HOT_SHARE_OF_PARTITION", 0)
    configure(
        {
            settings.HOT_KEY_ROWS.key: 3,
            settings.PERIODS_PER_KEY.key: 3,
            settings.SLOT_COLUMNS.key: 3,
        }
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every DataFrame written during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def write_file(tmp_path):
    """Return a function that writes text or bytes under `tmp_path` and returns the file path."""

    def write(name: str, content: str | bytes) -> str:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(path)

    return write
