"""Creating the target schema, through a stand-in connection, and skipping without settings."""

import pytest

from starloom.plans.jobs import refresh
from starloom.plans.jobs.publish import JdbcSink, PublishSettings

# Made-up credentials.
SETTINGS = PublishSettings(host="db.invalid", database="sales", user="loader", password="not-a-password", schema="Gold")


class StandIn:
    """Connection, metadata, result set and statement in one."""

    def __init__(self, schemas):
        self.schemas, self.row, self.ran, self.closed = schemas, None, [], 0

    def getMetaData(self):
        return self

    def getSchemas(self):
        self.rows = iter(self.schemas)
        return self

    def next(self):
        self.row = next(self.rows, None)
        return self.row is not None

    def getString(self, column):
        return self.row

    def createStatement(self):
        return self

    def execute(self, sql):
        self.ran.append(sql)

    def getAutoCommit(self):
        return True

    def close(self):
        self.closed += 1


@pytest.mark.parametrize("schemas, expected", [(["public", "gold"], ['CREATE SCHEMA "Gold"']), (["Gold"], [])])
def test_schema_is_created_only_if_absent(spark, monkeypatch, schemas, expected):
    connection = StandIn(schemas)
    monkeypatch.setattr(JdbcSink, "connect", lambda self: connection)
    JdbcSink(spark, SETTINGS).ensure_schema()
    assert connection.ran == expected
    assert connection.closed


def test_driver_class_is_loaded_by_the_session(spark):
    # Any class with a plain constructor proves the loading; it just cannot connect.
    settings = PublishSettings(**{**vars(SETTINGS), "driver": "java.util.ArrayList"})
    with pytest.raises(Exception, match="connect"):
        JdbcSink(spark, settings).connect()


def test_nothing_is_built_without_settings(spark, monkeypatch):
    monkeypatch.setattr(refresh, "bronze_from_extracts", lambda *args: pytest.fail("built the lake"))
    report = refresh.gold_publish(spark, "no-such-folder", PublishSettings())
    assert {row.status for row in report.collect()} == {"skipped"}
