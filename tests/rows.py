"""Short ways to write down a few rows and files. All values are made up for the tests."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, unix_micros

from tests.odd_data import EVENT_HEADER, UUID
from tillroll.frames import create_local_df
from tillroll.schemas import EVENT_SCHEMA, ITEM_SCHEMA

BASE_TIME = datetime(2022, 11, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400


def timestamp_at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def event(
    seconds: float | None, kind="view", product=1, price="9.99", user=1, session=UUID
) -> tuple:
    """Build an event row timestamped ``seconds`` after ``BASE_TIME``."""
    return timestamp_at(seconds), kind, product, price and Decimal(price), user, session


def events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, EVENT_SCHEMA)


def events_at(spark: SparkSession, *seconds: float | None) -> DataFrame:
    """Create a DataFrame of otherwise identical events at the given offsets from ``BASE_TIME``."""
    return events(spark, map(event, seconds))


def items(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_df(spark, rows, ITEM_SCHEMA)


def collect_second_offsets(
    df: DataFrame, column: str = "event_time"
) -> list[float | None]:
    """Return the timestamps in ``column`` as seconds since ``BASE_TIME``, sorted with nulls last."""
    offset = (unix_micros(column) - unix_micros(lit(BASE_TIME))) / 1e6
    return sorted(
        (seconds for (seconds,) in df.select(offset).collect()),
        key=lambda s: (s is None, s),
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def make_csv_line(offset_seconds: int, price: str = "9.99") -> str:
    """Return the CSV line for ``event(offset_seconds, price=price)``."""
    return (
        f"{timestamp_at(offset_seconds):%Y-%m-%d %H:%M:%S} UTC,view,1,{price},1,{UUID}"
    )


def write_csv(path: Path, *lines: str, header: str = EVENT_HEADER) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return str(path)


def write_edge_case_folder(folder: Path) -> tuple[str, dict[str, list[int]]]:
    """Write valid CSV files with edge-case names or a very long header, plus one empty file.

    Return the folder path and the event time offsets in each valid file.
    """
    offsets_by_file = {
        name: [offset]
        for offset, name in enumerate(["wide", "a", "_b", ".c", "_d=1", "at 10:30"])
    }
    for name, (offset,) in offsets_by_file.items():
        write_csv(folder / f"{name}.csv", make_csv_line(offset))
    write_csv(
        folder / "wide.csv",
        f"{make_csv_line(0)},",
        header=f"{EVENT_HEADER},{'x' * 200_000}",
    )
    (folder / "empty.csv").touch()
    return str(folder), offsets_by_file
