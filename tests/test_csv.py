"""Reading and judging CSV text. The broken lines and values here are made up for the tests."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.odd_data import EVENT_HEADER, UUID
from tests.rows import timestamp_at, collect_row_counts, make_csv_line, write_csv
from tillroll.errors import RefusedFileError
from tillroll.frames import create_local_df
from tillroll.functions import values
from tillroll.functions.measures import percent
from tillroll.sources.csv_files import list_csv_files, read_text, stem
from tillroll.sources.csv_parser import EVENT_FILE_SCHEMA, good_rows, parse_lines
from tillroll.sources.csv_records import assemble_records
from tillroll.sources.landing import LandingArchive

TWO_TEXT_COLUMNS = {"a": values.parse_text, "b": values.parse_text}

# For each parser: valid inputs mapped to their expected values, and invalid inputs.
PARSER_CASES = {
    values.parse_instant: (
        {
            "2022-11-01 00:00:00 UTC": timestamp_at(0),
            "2022-11-01T00:00:00.000001Z": timestamp_at(0.000001),
            "2022-11-01 14:00:00+14:00": timestamp_at(0),
            "2022-10-31 20:30:00.5-03:30": timestamp_at(0.5),
            "2022-11-01 00:00:00": timestamp_at(0),
        },
        [
            "2023-02-29 00:00:00",
            "2022-11-01",
            "2022-11-01 24:00:00",
            "2022-11-01 00:00:00 CET",
            "2022-11-01 00:00:00\n",
        ],
    ),
    values.parse_id32: (
        {"12": 12, "12.0": 12, "-2147483648": -(2**31)},
        ["2147483648", "12.5", " 1", "+1", "1e3"],
    ),
    values.parse_id64: ({"1000000000000000001.0": 10**18 + 1}, [str(2**63), "guest"]),
    values.parse_price: (
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1.004" + "9" * 60: Decimal(1),
            "0" * 50: Decimal(0),
        },
        ["100000000", "99999999.995", ".5", "1e2"],
    ),
    values.parse_uuid: (
        dict.fromkeys([UUID, UUID.upper(), f"{{{UUID}}}", UUID.replace("-", "")], UUID),
        [UUID[1:], f"{{{UUID}", UUID.replace("-", "", 1), UUID.replace("f", "g")],
    ),
}


def read_ordered_lines(spark, path: str) -> list[str]:
    return [
        row.line_text
        for row in read_text(spark, [path]).lines.orderBy("line_id").collect()
    ]


@pytest.mark.parametrize("parse", PARSER_CASES)
def test_values_are_parsed_strictly(spark, parse):
    valid, invalid = PARSER_CASES[parse]
    input_df = create_local_df(spark, zip([*valid, *invalid]), "text string")
    actual = (
        input_df.select("text", parse(col("text")).alias("value")).toArrow().to_pydict()
    )
    assert dict(
        zip(actual["text"], actual["value"], strict=True)
    ) == valid | dict.fromkeys(invalid)


def test_percent_rounds_half_up_and_returns_zero_for_zero_denominator(spark):
    input_df = create_local_df(
        spark, [(1, 32), (0, 0), (10**18, 10**18)], "part bigint, whole bigint"
    )
    actual = input_df.select(percent(col("part"), col("whole"))).collect()
    assert [value for (value,) in actual] == [Decimal("3.13"), 0, 100]


def test_each_line_reports_status_and_first_error_in_header_order(spark, tmp_path):
    expected_by_line = {
        "1,2.5": ("good", None),
        '"NULL",N/A': ("good", None),
        "": ("blank", None),
        "x,y": ("bad", "user_id"),
        "1,y": ("bad", "price"),
        "user_id,price": ("bad", "user_id"),
        "1": ("bad", "shape"),
        "1,2,": ("bad", "shape"),
        '1,"2': ("bad", "shape"),
    }
    path = write_csv(tmp_path / "a.csv", *expected_by_line, header="user_id,price")
    parsed_df = parse_lines(read_text(spark, [path]), EVENT_FILE_SCHEMA)
    assert {
        row.line_text: (row.status, row.reason) for row in parsed_df.collect()
    } == expected_by_line


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    paths = [
        write_csv(tmp_path / "plain.csv", '"x ""y"", z", padded ', header="a,b"),
        write_csv(tmp_path / "swapped.csv", "2,extra,1,again", header='"b",c,a,a'),
        write_csv(tmp_path / "short [1].csv", "only", header="b"),
    ]
    valid_df = good_rows(parse_lines(read_text(spark, paths), TWO_TEXT_COLUMNS))
    assert collect_row_counts(valid_df) == Counter(
        [('x "y", z', " padded "), ("1", "2"), (None, "only")]
    )


def test_handles_bom_crlf_and_missing_trailing_newline(spark, tmp_path):
    (path := tmp_path / "a.csv").write_bytes(
        "a,b\r\n1,2\r\n\r\n3,4".encode("utf-8-sig")
    )
    assert read_text(spark, [str(path)]).headers == {str(path): ("a", "b")}
    assert read_ordered_lines(spark, str(path)) == ["1,2", "", "3,4"]


def test_drops_only_header_when_file_spans_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    configure("spark.sql.files.openCostInBytes", 0)
    lines = [
        EVENT_HEADER if second % 7 == 0 else make_csv_line(second)
        for second in range(200)
    ]
    path = write_csv(tmp_path / "a.csv", *lines)
    assert read_text(spark, [path]).lines.rdd.getNumPartitions() > 10
    assert read_ordered_lines(spark, path) == lines


def test_lists_only_top_level_csv_files(spark, tmp_path):
    for name in (
        "a.csv",
        "B.CSV",
        "notes.txt",
        "sub/c.csv",
        "folder.csv/d.csv",
        "pieces.csv/part-0",
    ):
        write_csv(tmp_path / name)
    assert [stem(path) for path in list_csv_files(spark, str(tmp_path))] == [
        "a",
        "pieces",
    ]
    with pytest.raises(FileNotFoundError):
        list_csv_files(spark, str(tmp_path / "missing"))


@pytest.mark.parametrize("name", ["_a.csv", ".a.csv", "at 10:30.csv"])
def test_reads_files_hidden_from_spark_and_leaves_them_in_place(spark, tmp_path, name):
    assert read_ordered_lines(spark, write_csv(tmp_path / name, make_csv_line(0))) == [
        make_csv_line(0)
    ]
    assert [path.name for path in tmp_path.iterdir()] == [name]


def test_missing_header_raises_unless_skip_unreadable(spark, tmp_path):
    (empty_path := tmp_path / "empty.csv").touch()
    with pytest.raises(RefusedFileError, match="header"):
        read_text(spark, [str(empty_path)])
    assert list(
        read_text(spark, [str(empty_path)], skip_unreadable=True).unreadable
    ) == [str(empty_path)]


def test_drops_only_headers_without_extra_scans_when_files_share_partitions(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", 0)
    lines = ["1,2", "a,b", "", "a,b"]
    paths = [
        write_csv(tmp_path / f"é {index}%+.csv", *lines, header="a,b")
        for index in range(40)
    ]
    (windows_path := tmp_path / "windows.csv").write_bytes(
        "\r\n".join(["a,b", *lines]).encode("utf-8-sig")
    )
    few_files_df, many_files_df = (
        read_text(spark, [*input_paths, str(windows_path)]).lines
        for input_paths in (paths[:1], paths)
    )
    assert [
        row.line_text for row in many_files_df.orderBy("line_id").collect()
    ] == lines * 41

    scan_counts = [
        df._jdf.queryExecution().sparkPlan().toString().count("FileScan")
        for df in (few_files_df, many_files_df)
    ]
    assert scan_counts == [2, 2]


def test_restored_file_preserves_line_order_across_part_files(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    lines = [f"{index},x" if index % 9 else "" for index in range(300)]
    archive = LandingArchive(
        create_local_df(
            spark, [("in/a.csv", "a,b")], "file_path string, header_line string"
        ),
        create_local_df(
            spark,
            reversed(
                [(3 * index, "in/a.csv", text) for index, text in enumerate(lines)]
            ),
            "line_id bigint, file_path string, line_text string",
        ),
    )
    path = archive.restore_file("in/a.csv")
    assert len(read_text(spark, [path]).lines.inputFiles()) > 1
    assert read_ordered_lines(spark, path) == lines


def test_multiline_records_are_assembled_across_partitions(
    spark, tmp_path, configure, at_any_size
):
    configure("spark.sql.files.maxPartitionBytes", 200)
    texts = ["plain", "two\nlines", '\n\n1,2\n"', 'a "b"\n"c"\nd', "long\n" * 200] * 3
    records = [
        '{},"{}"'.format(index, text.replace('"', '""'))
        for index, text in enumerate(texts)
    ]
    malformed_records = ['too,"many\nfields",here', 'never,"closed\n1,2']
    path = write_csv(
        tmp_path / "a.csv",
        malformed_records[0],
        "",
        *records,
        malformed_records[1],
        header="a,b",
    )

    assembled = assemble_records(read_text(spark, [path]))
    valid_df = good_rows(parse_lines(assembled.text, TWO_TEXT_COLUMNS))
    assert collect_row_counts(valid_df) == Counter(
        (str(index), text) for index, text in enumerate(texts)
    )
    assert {row.line_text for row in assembled.misshapen.collect()} == {
        'too,"many',
        'never,"closed',
    }
