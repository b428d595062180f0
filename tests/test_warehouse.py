from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cinestrata.runtime import scratch
from cinestrata.runtime.actions import create_small_dataframe
from cinestrata.runtime.files import Location
from cinestrata.runtime.session import with_defaults
from cinestrata.sources.warehouse import ConstraintViolation, IncompleteTable, Warehouse
from cinestrata.tables import DIRECTORS, Table
from tests.comparing import assert_rows

FILMS = Table(
    "silver",
    "films",
    "id bigint, director_id bigint",
    primary_key=("id",),
    foreign_keys=(("director_id", DIRECTORS),),
)


def make_table_dfs(spark, directors, films):
    return {
        DIRECTORS: create_small_dataframe(spark, directors, DIRECTORS.columns),
        FILMS: create_small_dataframe(spark, films, FILMS.columns),
    }


def test_rejected_publish_leaves_tables_unchanged_and_quarantines_each_invalid_row_once(
    spark, warehouse
):
    warehouse.publish("films", make_table_dfs(spark, [(1, "Dee")], [(1, 1), (2, None)]))
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.publish(
            "films",
            make_table_dfs(spark, [(2, "Kim")], [(5, 2), (6, 1), (6, 2), (None, 2)]),
        )

    assert exc_info.value.violations == {FILMS: 3}
    assert_rows(warehouse.read(DIRECTORS), [(1, "Dee")])
    assert_rows(warehouse.read(FILMS), [(1, 1), (2, None)])
    assert_rows(
        warehouse.quarantined("films_violations"),
        [
            (
                "films",
                ["primary key", "foreign key director_id"],
                '{"id":6,"director_id":1}',
            ),
            ("films", ["primary key"], '{"id":6,"director_id":2}'),
            ("films", ["primary key"], '{"id":null,"director_id":2}'),
        ],
    )


def test_extend_validates_new_rows_against_existing_rows(spark, warehouse):
    warehouse.replace(
        DIRECTORS, create_small_dataframe(spark, [(1, "Dee")], DIRECTORS.columns)
    )
    with pytest.raises(ConstraintViolation):
        warehouse.extend(
            "more",
            {DIRECTORS: create_small_dataframe(spark, [(2, "Dee")], DIRECTORS.columns)},
        )
    warehouse.extend(
        "more",
        {DIRECTORS: create_small_dataframe(spark, [(2, "dee")], DIRECTORS.columns)},
    )
    assert_rows(warehouse.read(DIRECTORS), [(1, "Dee"), (2, "dee")])


def test_append_casts_to_schema_and_rejects_invalid_values(spark, warehouse):
    schema = "director string, extra int, id string"
    warehouse.append(
        DIRECTORS, create_small_dataframe(spark, [("Dee", 0, "7")], schema)
    )
    with pytest.raises(PySparkException, match="id does not fit bigint"):
        warehouse.append(
            DIRECTORS, create_small_dataframe(spark, [("Kim", 0, "seven")], schema)
        )
    assert_rows(warehouse.read(DIRECTORS), [(7, "Dee")])


def test_hash_collisions_are_not_treated_as_duplicate_keys(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    warehouse.publish(
        "films", make_table_dfs(spark, [(1, "Dee"), (2, "Kim")], [(1, 2), (2, 2)])
    )
    assert_rows(warehouse.read(DIRECTORS), [(1, "Dee"), (2, "Kim")])


def test_read_raises_for_partially_written_table(spark, warehouse):
    warehouse.replace(
        DIRECTORS, create_small_dataframe(spark, [(1, "Dee")], DIRECTORS.columns)
    )
    failing_df = spark.range(9).selectExpr(
        "id", "if(id < 8, 'x', raise_error('lost')) AS director"
    )
    with pytest.raises(PySparkException):
        warehouse.replace(DIRECTORS, failing_df)
    with pytest.raises(IncompleteTable):
        warehouse.read(DIRECTORS)


def publish_with_failure(warehouse, table_dfs, step):
    """Publish with a failure injected at ``step`` of the films commit, after directors is committed."""
    original_method = getattr(Location, step)

    def fail_on_films(location, *args):
        if location.path.endswith(("films", "films.emptied.json")):
            raise OSError("planted failure")
        return original_method(location, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, step, fail_on_films)
        warehouse.publish("films", table_dfs)


@pytest.mark.parametrize(
    "step", ["exists", "create_json", "move_parts_to", "mark_committed"]
)
def test_next_writer_completes_interrupted_publish(spark, warehouse, step):
    warehouse.publish("films", make_table_dfs(spark, [(1, "Dee")], [(1, 1)]))
    publish_with_failure(warehouse, make_table_dfs(spark, [(2, "Kim")], [(5, 2)]), step)
    assert_rows(warehouse.read(DIRECTORS), [(2, "Kim")])
    # After a failure at the first step, both tables appear complete even though films is stale.
    assert warehouse.is_half_written(FILMS) == (step != "exists")

    assert_rows(Warehouse.for_writing(spark, warehouse.root.path).read(FILMS), [(5, 2)])
    assert_rows(warehouse.read(DIRECTORS), [(2, "Kim")])
    warehouse.publish("films", make_table_dfs(spark, [(3, "Lee")], [(6, 3)]))
    assert_rows(Warehouse.for_writing(spark, warehouse.root.path).read(FILMS), [(6, 3)])


def test_interrupted_publish_does_not_overwrite_newer_tables(spark, warehouse):
    publish_with_failure(
        warehouse, make_table_dfs(spark, [(2, "Kim")], [(5, 2)]), "exists"
    )
    warehouse.publish("films", make_table_dfs(spark, [(3, "Lee")], [(6, 3)]))
    failing_df = spark.sql("SELECT 4L AS id, string(raise_error('lost')) AS director")
    with pytest.raises(PySparkException):
        warehouse.replace(DIRECTORS, failing_df)

    reopened = Warehouse.for_writing(spark, warehouse.root.path)
    assert_rows(reopened.read(FILMS), [(6, 3)])
    assert not reopened.has(DIRECTORS)


def test_publish_cleans_up_staging(spark, warehouse):
    warehouse.publish("films", make_table_dfs(spark, [], []))
    assert (warehouse.root / "_staging").children() == []
    assert warehouse.stored_types(FILMS) == [
        ("id", "bigint"),
        ("director_id", "bigint"),
    ]


def test_scratch_tables_remain_in_checkpoint_dir_until_scope_exits(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = scratch.materialise(spark.range(2))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch.scope():
        scratch.materialise(spark.range(3))
        assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert set(checkpoint_dir.iterdir()) == initial_paths
    assert outer_df.count() == 2


def test_spare_transfers_table_to_enclosing_scope(spark):
    with scratch.scope():
        with scratch.scope() as inner_scope:
            retained_df = inner_scope.spare(scratch.materialise(spark.range(3)))
        assert retained_df.count() == 3
    assert not scratch.get_materialised_location(retained_df).exists()


def test_release_ignores_non_scratch_tables(spark, warehouse):
    warehouse.replace(
        DIRECTORS, create_small_dataframe(spark, [(1, "Dee")], DIRECTORS.columns)
    )
    scratch.release(warehouse.read(DIRECTORS))
    assert warehouse.read(DIRECTORS).count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    assert with_defaults(session).conf.get(key) == "false"
