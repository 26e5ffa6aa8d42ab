import pytest
from pyspark.sql import functions as F

from tessera.operators import metering as ops
from tessera.plans import metering
from tessera.sources.archive import write_archive

from oracle import assert_same

CASES = [
    (metering.hourly_bytes_by_user, ops.HOURLY_BYTES_BY_USER_SQL),
    (metering.hourly_bytes_by_antenna, ops.HOURLY_BYTES_BY_ANTENNA_SQL),
    (metering.hourly_bytes_by_app, ops.HOURLY_BYTES_BY_APP_SQL),
    (metering.hourly_metrics_all, ops.HOURLY_METRICS_ALL_SQL),
    (metering.hourly_quota_violations, ops.HOURLY_QUOTA_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_hourly_totals_match_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same(query(spark, tables), tables, sql)


def test_provisioning_is_idempotent(spark, small_dir, tmp_path):
    db = str(tmp_path / "db")
    first = metering.subscriber_provisioning(spark, small_dir, db).count()
    second = metering.subscriber_provisioning(spark, small_dir, db)
    assert second.count() == first
    assert_same(second, small_dir, ops.SUBSCRIBER_PROVISIONING_SQL)


# Invented events and subscribers for the job tests.
EVENTS = "id string, antenna_id string, bytes long, app string, event_time timestamp, year int, month int, day int, hour int"
USERS = "id string, name string, email string, quota long"


@pytest.fixture
def job(spark, tmp_path):
    def events(hour, *sizes):
        rows = [(f"d{i}", "a", size, "x", None, 2026, 3, 29, hour) for i, size in enumerate(sizes)]
        write_archive(spark.createDataFrame(rows, EVENTS), str(tmp_path / "archive"))

    def users(quota):
        folder = tmp_path / f"db-{quota}"
        metering.provision_users(spark, spark.createDataFrame([("d0", "n", "e", quota)], USERS), str(folder))
        return folder

    events(1, 10, 20)
    events(2, 30)
    return str(tmp_path / "archive"), events, users


@pytest.mark.parametrize("zone", ["UTC", "Europe/Madrid"])
def test_hourly_job_keeps_other_hours_in_any_session_zone(spark, job, zone):
    archive, _, users = job
    db = str(users(5))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert metering.run_hourly_metering(spark, db, archive, "2026-03-29T01:00Z").count() == 4
        assert metering.run_hourly_metering(spark, db, archive, "2026-03-29T02:00Z").count() == 3
        assert metering.run_hourly_metering(spark, db, archive, "2026-03-29T01:00Z").count() == 4
        assert metering.read_bytes_hourly(spark, db).count() == 7
        assert metering.read_quota_limits(spark, db).count() == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hourly_job_drops_violations_that_no_longer_hold(spark, job):
    archive, _, users = job
    db = users(5)
    metering.run_hourly_metering(spark, str(db), archive, "2026-03-29T01:00Z")
    assert metering.read_quota_limits(spark, str(db)).count() == 1
    (db / "user_metadata").rename(db / "old_user_metadata")
    (users(500) / "user_metadata").rename(db / "user_metadata")
    metering.run_hourly_metering(spark, str(db), archive, "2026-03-29T01:00Z")
    assert metering.read_quota_limits(spark, str(db)).count() == 0


def test_hourly_job_of_an_hour_without_events(spark, job):
    archive, _, users = job
    assert metering.run_hourly_metering(spark, str(users(5)), archive, "2026-03-29T07:00Z").count() == 0


def test_backfill_resumes_and_includes_late_events(spark, job):
    archive, events, users = job
    db = str(users(5))
    metering.run_hourly_metering(spark, db, archive, "2026-03-29T01:00Z")  # a run that stopped after one hour
    assert metering.run_hourly_backfill(spark, db, archive, hours_per_run=1).count() == 7
    events(2, 12)
    total = metering.run_hourly_backfill(spark, db, archive).where("type = 'user_bytes_total'").agg(F.sum("value"))
    assert total.first()[0] == 10 + 20 + 30 + 12
