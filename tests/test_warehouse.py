from itertools import count
from posixpath import basename

import pytest
from pyspark.sql.functions import raise_error

from tests.stops import crash_before_change
from tillroll.errors import MissingTableError, UnfinishedTableError
from tillroll.frames import create_local_df
from tillroll.sinks.warehouse import Warehouse, to_table_name


def make_partitioned_numbers(spark, *values: int):
    """Build a DataFrame of integers ``n`` with partition column ``part`` set to ``n // 10``."""
    return create_local_df(spark, ((n, n // 10) for n in values), "n int, part int")


def read_numbers(warehouse: Warehouse, table: str) -> list[int]:
    return sorted(row.n for row in warehouse.read(table).collect())


def with_injected_failure(df):
    return df.repartition(2).withColumn(
        "n", raise_error("a failure made up for the test").cast("int")
    )


def test_table_can_be_replaced_by_query_on_itself(spark, warehouse):
    original_df = warehouse.replace("t", make_partitioned_numbers(spark, 1, 2))
    warehouse.replace("t", original_df.filter("n > 1"), notes={"step": 2})
    assert (read_numbers(warehouse, "t"), warehouse.notes("t"), warehouse.tables()) == (
        [2],
        {"step": 2},
        ["t"],
    )


def test_failed_write_or_validation_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", make_partitioned_numbers(spark, 1))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace(
            "t", with_injected_failure(make_partitioned_numbers(spark, 2))
        )
    with pytest.raises(ValueError), warehouse.replacing(
        "t", make_partitioned_numbers(spark, 3)
    ):
        raise ValueError
    assert (read_numbers(warehouse, "t"), warehouse.tables()) == ([1], ["t"])


def test_table_and_backup_recover_from_crash_at_any_point(spark):
    outcomes = []
    for crash_point in count():
        warehouse = Warehouse.scratch(spark)

        def publish(n: int, warehouse: Warehouse = warehouse) -> None:
            with warehouse.replacing(
                "t", make_partitioned_numbers(spark, n), keep_backup=True
            ):
                pass

        publish(1)
        publish(2)
        crashed = crash_before_change(crash_point, lambda: publish(3))
        warehouse.recover("t")
        assert warehouse.tables() == ["t", "t_old"]
        outcomes.append(
            (read_numbers(warehouse, "t_old"), read_numbers(warehouse, "t"))
        )
        if not crashed:
            break
    assert outcomes == [([1], [2]), ([2], [3]), ([2], [3]), ([2], [3])]


def test_partitions_and_notes_update_atomically_despite_crash_at_any_point(
    spark, warehouse
):
    def overwrite_partitions() -> None:
        warehouse.replace_partitions(
            "t",
            make_partitioned_numbers(spark, 12, 41),
            "part",
            ["1", "2"],
            notes={"step": 2},
        )

    outcomes = []
    for crash_point in count():
        warehouse.replace(
            "t",
            make_partitioned_numbers(spark, 1, 11, 21),
            partition_by="part",
            notes={"step": 1},
        )
        crashed = crash_before_change(crash_point, overwrite_partitions)
        warehouse.recover("t")
        assert warehouse.tables() == ["t"]
        outcomes.append((read_numbers(warehouse, "t"), warehouse.notes("t")["step"]))
        if not crashed:
            break
    assert crash_point > 4
    assert outcomes == [([1, 11, 21], 1)] + crash_point * [([1, 12, 41], 2)]
    assert warehouse.partitions("t") == ["0", "1", "4"]


def test_read_fails_while_partition_overwrite_is_incomplete(spark, warehouse):
    warehouse.replace("t", make_partitioned_numbers(spark, 1, 11), partition_by="part")
    assert crash_before_change(
        2,
        lambda: warehouse.replace_partitions(
            "t", make_partitioned_numbers(spark, 12), "part", ["1"]
        ),
    )
    with pytest.raises(UnfinishedTableError):
        warehouse.read("t")


def test_append_batch_is_atomic_idempotent_and_matches_columns_by_name(
    spark, warehouse
):
    assert warehouse.append_batch("t", make_partitioned_numbers(spark, 1), "first/1%")
    files_before = set(warehouse.read("t").inputFiles())
    with pytest.raises(Exception, match="made up"):
        warehouse.append_batch(
            "t", with_injected_failure(make_partitioned_numbers(spark, 99)), "second"
        )
    assert warehouse.append_batch(
        "t", make_partitioned_numbers(spark, 25).select("part", "n"), "second"
    )
    assert not warehouse.append_batch(
        "t", make_partitioned_numbers(spark, 1), "first/1%"
    )
    assert read_numbers(warehouse, "t") == [1, 25]
    assert files_before < set(warehouse.read("t").inputFiles())
    with pytest.raises(ValueError):
        warehouse.append_batch(
            "t", make_partitioned_numbers(spark, 3).drop("part"), "third"
        )


def test_append_batch_after_full_overwrite_recovers_from_crashes(spark, warehouse):
    def get_file_names() -> set[str]:
        return {basename(path) for path in warehouse.read("t").inputFiles()}

    for crash_point in count():
        warehouse.replace("t", make_partitioned_numbers(spark, 1), notes={"step": 1})
        files_before = get_file_names()
        crashed = crash_before_change(
            crash_point,
            lambda: warehouse.append_batch(
                "t", make_partitioned_numbers(spark, 2), "next"
            ),
        )
        warehouse.append_batch("t", make_partitioned_numbers(spark, 2), "next")
        assert (
            read_numbers(warehouse, "t"),
            warehouse.notes("t"),
            warehouse.tables(),
        ) == ([1, 2], {"step": 1}, ["t"])
        assert (
            warehouse.read("t").columns == ["n", "part"]
            and files_before < get_file_names()
        )
        if not crashed:
            break


def test_attached_table_files_are_not_modified(spark, warehouse, tmp_path):
    make_partitioned_numbers(spark, 1).write.parquet(path := str(tmp_path / "data"))
    warehouse.attach("t", path)
    with pytest.raises(ValueError):
        warehouse.append_batch("t", make_partitioned_numbers(spark, 2), "next")
    warehouse.replace("t", make_partitioned_numbers(spark, 2))
    assert (read_numbers(warehouse, "t"), spark.read.parquet(path).first().n) == (
        [2],
        1,
    )


def test_error_lists_all_missing_tables(warehouse):
    with pytest.raises(MissingTableError, match="a, b"):
        warehouse.read_all(["a", "b"])


def test_labels_map_to_valid_unique_table_names(warehouse):
    labels = [
        "data_2022_oct",
        "Data_2022_oct",
        "data 2022-oct",
        "x__staged",
        "a; DROP TABLE b",
        "é",
        "",
    ]
    names = [to_table_name(label) for label in labels]
    assert names[0] == "data_2022_oct"
    assert len({warehouse.catalog.qualified(name) for name in names}) == len(labels)
    assert not any("__" in name for name in names)
