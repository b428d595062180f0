from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from cinestrata import tables
from cinestrata.operators.reshape import flatten
from cinestrata.plans.sql import NAME_OCCURRENCES, RAW_RECORDS
from cinestrata.sources.inputs import Inputs
from cinestrata.sources.warehouse import Warehouse
from cinestrata.streaming import queries, readings, records, sql
from cinestrata.streaming.sinks import UpsertTable
from tests.awkward import generate_edge_case_tables
from tests.building import MONDAY, at, append_input_files, reading, write_inputs
from tests.comparing import assert_rows, run_subtests, rows, fetch_sql_rows

MINUTES_PER_DAY = 24 * 60
MONDAY_EPOCH_DAY = int(MONDAY.timestamp()) // (MINUTES_PER_DAY * 60)

FIRST_POSITIONS = f"""
WITH {RAW_RECORDS}, {NAME_OCCURRENCES} SELECT dimension, name, min(record_pos) FROM mentions GROUP BY 1, 2
"""

FINAL_TABLES = {
    readings.RankAlerts: sql.STREAM_RANK_ALERTS,
    records.DimensionKeys: FIRST_POSITIONS,
    records.BronzeIngest: sql.STREAM_BRONZE_INGEST,
    records.GenreMetrics: sql.STREAM_GENRE_METRICS,
    readings.GenreTrend: sql.STREAM_GENRE_TREND,
    readings.PollingSessions: sql.STREAM_POLLING_SESSIONS,
    readings.LoadLag: sql.STREAM_LOAD_LAG,
    readings.LatestReading: sql.STREAM_LATEST_READING,
    readings.DailyActivity: sql.STREAM_DAILY_ACTIVITY,
}


def with_failure_before_commit(job_class):
    """Return a job subclass that fails after writing a batch but before Spark commits it."""

    class FailingJob(job_class):
        def apply(self, batch, batch_id):
            super().apply(batch, batch_id)
            raise OSError("planted failure")

    return FailingJob


def test_results_are_unaffected_by_out_of_order_input_and_crash(
    spark, subtests, awkward_dir, tmp_path
):
    def check(job_class):
        static_tables = [tables.GENRES, tables.MEDIA_GENRES]
        warehouse = Warehouse.copy_of(
            spark, Inputs(spark, awkward_dir).catalog, static_tables
        )
        landing = Inputs(spark, str(tmp_path / job_class.__name__))
        sources = {
            name: generate_edge_case_tables()[name] for name in job_class.sources
        }
        for source in sources.values():
            Random(5).shuffle(source)
        for batch_index in range(3):
            append_input_files(
                landing.folder.path,
                **{name: source[batch_index::3] for name, source in sources.items()},
            )
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="planted failure"):
                    with_failure_before_commit(job_class)(warehouse).drain(landing)
            else:
                job_class(warehouse).drain(landing)

        result = job_class(warehouse).result()
        if job_class is records.BronzeIngest:
            result = flatten(result, "payload")
            audit_rows = rows(warehouse.read(tables.AUDIT_LOG), "load_id", "row_count")
            assert [load_id for load_id, _ in audit_rows] == [1, 2, 3]
            assert sum(count for _, count in audit_rows) == result.count()
            assert job_class(warehouse).quarantine.read().count() == 9
        assert_rows(
            result.drop("id"), fetch_sql_rows(FINAL_TABLES[job_class], awkward_dir)
        )

    run_subtests(subtests, FINAL_TABLES, check)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends input rows, runs a job on them and returns its output table."""

    def run(job, **new_rows):
        job.drain(Inputs(spark, append_input_files(tmp_path / "landing", **new_rows)))
        return job.result()

    return run


def test_surrogate_keys_are_stable_with_late_records(warehouse, deliver):
    job = records.DimensionKeys(warehouse)
    deliver(job, raw_media=[(8, {"director": "Kim"}), (9, {"director": "Dee"})])
    keys_df = deliver(
        job, raw_media=[(1, {"director": "Lee"}), (2, {"director": "Dee"})]
    )
    assert_rows(
        keys_df.drop("dimension"), [("Kim", 1, 8), ("Dee", 2, 2), ("Lee", 3, 1)]
    )
    assert_rows(warehouse.read(tables.DIRECTORS), enumerate(["Kim", "Dee", "Lee"], 1))


def test_surrogate_keys_are_contiguous_in_every_dimension(spark, small_sample_dir):
    keys_df = queries.stream_dimension_keys(spark, small_sample_dir)
    assert_rows(keys_df.drop("id"), fetch_sql_rows(FIRST_POSITIONS, small_sample_dir))
    for dimension_name in tables.DIMENSIONS:
        ids = [
            key
            for dimension, key in rows(keys_df, "dimension", "id")
            if dimension == dimension_name
        ]
        assert ids == list(range(1, len(ids) + 1))


def test_late_reading_merges_two_sessions(warehouse, deliver):
    job = readings.PollingSessions(warehouse)
    assert (
        deliver(job, rank_readings=[reading(1, 0), reading(2, 60, rank=90)]).count()
        == 2
    )
    assert_rows(
        deliver(job, rank_readings=[reading(3, 30)]), [(1, at(0), at(60), 3, 10)]
    )


def test_late_reading_retracts_alert(warehouse, deliver):
    job = readings.RankAlerts(warehouse)
    alerts_df = deliver(job, rank_readings=[reading(1, 0), reading(2, 60, rank=150)])
    assert_rows(alerts_df, [(2, 1, 1, 50, 0, "rank_jump")])
    assert_rows(deliver(job, rank_readings=[reading(3, 30, rank=125)]), [])


def test_redelivery_horizon_drops_duplicates_but_keeps_late_readings(
    spark, warehouse, tmp_path
):
    job = readings.DailyActivity(warehouse)
    for batch in ([reading(1, 0)], [reading(1, 0), reading(2, -1_000_000)]):
        landing = Inputs(
            spark, append_input_files(tmp_path / "landing", rank_readings=batch)
        )
        job.start(landing, redelivery_horizon="1 hour").awaitTermination()
    assert_rows(job.result().select("readings"), [(1,), (1,)])


def test_running_stream_updates_table_after_each_batch(spark, warehouse, tmp_path):
    landing = Inputs(
        spark, append_input_files(tmp_path / "landing", rank_readings=[reading(1, 0)])
    )
    query = readings.LatestReading(warehouse).start(landing, interval="0 seconds")
    try:
        for latest_id in (1, 2):
            query.processAllAvailable()
            latest_df = warehouse.read(readings.LatestReading.table)
            assert_rows(latest_df.select("media_id", "reading_id"), [(1, latest_id)])
            append_input_files(landing.folder.path, rank_readings=[reading(2, 5)])
        query.processAllAvailable()
    finally:
        query.stop()


def test_batch_reads_and_rewrites_only_affected_partitions(
    spark, subtests, tmp_path, monkeypatch
):
    history = [
        reading(day, day * MINUTES_PER_DAY + 600, rank=day % 2 * 60)
        for day in range(0, 27, 3)
    ]
    original_read = UpsertTable.read
    days_read = defaultdict(set)

    def track_read(table, parts):
        job_name = table.table.name.partition("/")[0]
        days_read[job_name].update(
            epoch_day - MONDAY_EPOCH_DAY
            for epoch_day in parts
            if epoch_day >= MONDAY_EPOCH_DAY
        )
        return original_read(table, parts)

    monkeypatch.setattr(UpsertTable, "read", track_read)
    expected = {
        readings.RankAlerts: {21, 24},
        readings.LoadLag: {24},
        readings.PollingSessions: {24},
        readings.DailyActivity: {24},
    }

    def check(job_class):
        job = job_class(Warehouse.temporary(spark))
        landing = Inputs(
            spark, write_inputs(tmp_path / job.table.name, rank_readings=history)
        )
        job.drain(landing)
        original_files = set(job.result().inputFiles())
        days_read[job.table.name].clear()
        append_input_files(
            landing.folder.path,
            rank_readings=[reading(99, 24 * MINUTES_PER_DAY + 610, rank=500)],
        )
        job.drain(landing)
        assert days_read[job.table.name] == expected[job_class]
        rewritten_partitions = {
            path.split("/")[-2]
            for path in original_files ^ set(job.result().inputFiles())
        }
        assert rewritten_partitions == {f"part={MONDAY_EPOCH_DAY + 24}"}
        assert (job.warehouse.root / "_staging").children() == []

    run_subtests(subtests, expected, check)


def test_partially_committed_batch_is_applied_exactly_once(
    warehouse, deliver, monkeypatch
):
    job = readings.PollingSessions(warehouse)
    original_install = UpsertTable.install
    deliver(job, rank_readings=[reading(1, MINUTES_PER_DAY - 40)])

    def fail_during_install(table, rewrite):
        original_install(table, rewrite._replace(emptied=[]))
        raise OSError("planted failure")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "install", fail_during_install)
        deliver(job, rank_readings=[reading(2, MINUTES_PER_DAY - 10)])
    sessions_df = deliver(job, rank_readings=[reading(3, MINUTES_PER_DAY + 20)])
    assert_rows(
        sessions_df, [(1, at(MINUTES_PER_DAY - 40), at(MINUTES_PER_DAY + 20), 3, 0)]
    )
