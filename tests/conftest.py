import pytest

from tests.support import start_session
from trustmart.sources.files import Folder
from trustmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_conf))


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Inject a one-time failure after the files of a given table version are written but before they are committed."""

    def inject_failure(table: str, version: int) -> None:
        original_create_json = Folder.create_json

        def create_json_or_fail(folder: Folder, name: str, content) -> None:
            if folder.path.endswith(table) and name == f"versions/{version:010d}.json":
                monkeypatch.setattr(Folder, "create_json", original_create_json)
                raise InterruptedError("stopped by the test")
            original_create_json(folder, name, content)

        monkeypatch.setattr(Folder, "create_json", create_json_or_fail)

    return inject_failure
