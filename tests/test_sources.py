"""Tests for readers and writers. The malformed lines and request bodies are synthetic."""

import pytest
from pyspark.errors import PySparkException

from tests.datasets import (
    BASE_TIMESTAMP,
    UNBALANCED_BODIES,
    create_dataframe,
    make_visit,
    write_rows,
)
from tests.helpers import collect_sorted_tuples
from tillwise.concurrency import map_concurrently
from tillwise.schema import (
    LINE_SCHEMA,
    LONG,
    REQUEST_SCHEMA,
    STRING,
    VISIT_SCHEMA,
    make_schema,
)
from tillwise.sources.filesystem import exists
from tillwise.sources.keyed_table import KeyedTable, build_key_filter
from tillwise.sources.requests import (
    parse_requests,
    rejected_requests,
    explode_instances,
)
from tillwise.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    checkpoint,
    short_lived_scratch,
    stage_as_parquet,
)
from tillwise.sources.small_tables import MAX_SMALL_ROWS, fetch, create_small_table
from tillwise.sources.tables import (
    MissingColumnError,
    read_visits,
    write_partitions,
    write_table,
)
from tillwise.sources.visit_files import (
    CSV_SCHEMA,
    accepted_visits,
    parse_visit_lines,
    read_visit_lines,
    rejected_lines,
)

HEADER = ",".join(CSV_SCHEMA.names)
PAIRS = make_schema(key=LONG, text=STRING)


def make_csv_line(**overrides):
    return ",".join((dict.fromkeys(CSV_SCHEMA.names, "1") | overrides).values())


def parse_csv_lines(spark, lines):
    rows = [
        (line_no, "shop.csv", line_no, text)
        for line_no, text in enumerate(["\ufeff" + HEADER, *lines], start=1)
    ]
    return split(create_small_table(spark, rows, LINE_SCHEMA))


def split(lines_df):
    parsed_df = parse_visit_lines(lines_df)
    return accepted_visits(parsed_df), rejected_lines(parsed_df)


def test_parses_supported_csv_dialects(spark):
    expected_ages = {
        " 3\t": 3,
        '"3"': 3,
        ' "30.00" ': 30,
        "-0": 0,
        "007": 7,
        "2147483647": 2**31 - 1,
    }
    expected_ages |= dict.fromkeys(["", "NA", "NaN", "null", '""', '"NA"'])
    other_fields = {
        "id": "9223372036854775807.0",
        "precio_marca_1": "2.05",
        "precio_marca_2": "10.0",
    }
    other_fields["tamanio_ciudad"] = "NA\r"
    visits_df, rejected_df = parse_csv_lines(
        spark,
        [
            *(make_csv_line(edad=text, **other_fields) for text in expected_ages),
            "",
            " \r",
        ],
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(visits_df, "visit_seq", "edad", *other_fields)
    ]
    assert actual == [
        (age, 2**63 - 1, 2.05, 10.0, None) for age in expected_ages.values()
    ]
    assert visits_df.dtypes == create_dataframe(spark, []).dtypes
    assert rejected_df.isEmpty()


def test_accepts_line_with_all_values_missing(spark):
    visits_df, _ = parse_csv_lines(spark, ["," * 23])
    assert collect_sorted_tuples(visits_df) == [(2, *[None] * 24)]


def test_malformed_lines_are_rejected_with_line_numbers(spark):
    invalid_ages = [
        "3.5",
        "3.05",
        "3.",
        ".0",
        "+3",
        "1e3",
        "na",
        "１２",
        '" 3"',
        '"3',
        '""3""',
        "3 3",
        "2147483648",
    ]
    malformed_lines = [
        *(make_csv_line(edad=text) for text in invalid_ages),
        make_csv_line(id="9223372036854775808"),
        make_csv_line(precio_marca_1="2,5"),
        make_csv_line(precio_marca_1="Infinity"),
        make_csv_line().replace(",", ";"),
        make_csv_line()[2:],
        make_csv_line() * 2000,
        HEADER,
    ]
    visits_df, rejected_df = parse_csv_lines(spark, malformed_lines)
    assert visits_df.isEmpty()
    assert collect_sorted_tuples(rejected_df, "line_no", "line_text") == list(
        enumerate(malformed_lines, start=2)
    )


def test_csv_lines_are_numbered_in_file_order_across_partitions(spark, tmp_path):
    lines_by_file = {
        "a.csv": [HEADER, *(f"a{index}" for index in range(200))],
        "b.csv": [HEADER, "b0\r", "", "b2"],
    }
    for file_name, lines in lines_by_file.items():
        (tmp_path / file_name).write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    actual = collect_sorted_tuples(
        read_visit_lines(session, str(tmp_path)), "line_id", "line_no", "line_text"
    )
    numbered_lines = [
        pair for lines in lines_by_file.values() for pair in enumerate(lines, start=1)
    ]
    assert actual == [
        (line_id, *pair) for line_id, pair in enumerate(numbered_lines, start=1)
    ]


def test_csv_columns_are_matched_by_header(spark, tmp_path):
    header = ",".join(["", *reversed(CSV_SCHEMA.names)])
    indexed_line = ",".join(map(str, range(25)))
    short_line = make_csv_line()
    (tmp_path / "a.csv").write_text(
        "\r\n".join([header, indexed_line, indexed_line + "x", short_line])
    )
    visits_df, rejected_df = split(read_visit_lines(spark, str(tmp_path)))
    assert collect_sorted_tuples(visits_df) == [(2, *range(24, 0, -1))]
    expected_rejects = [
        (3, indexed_line + "x\r", "malformed"),
        (4, short_line, "does not fit the header"),
    ]
    assert (
        collect_sorted_tuples(rejected_df, "line_no", "line_text", "reason")
        == expected_rejects
    )

    (tmp_path / "b.csv").write_text(HEADER.replace("edad", "age"))
    with pytest.raises(MissingColumnError, match="b.csv: edad"):
        read_visit_lines(spark, str(tmp_path))


def parse_request_bodies(spark, bodies):
    rows = [
        (request_id, BASE_TIMESTAMP, "segment", body)
        for request_id, body in enumerate(bodies)
    ]
    return parse_requests(create_small_table(spark, rows, REQUEST_SCHEMA))


def test_keeps_only_finite_numbers_of_expected_type(spark):
    expected_by_instance = {
        '{"edad": 41, "id_marca": 3}': (41, 3),
        '{"id_marca": 3.0, "edad": 4.1e1}': (41, None),
        '{"edad": "41", "id_marca": 2}': (None, 2),
        '{"edad": "NaN", "id_marca": "2"}': (None, None),
        '{"edad": true, "id_marca": 2147483648}': (None, None),
        '{"edad": 1e999, "id_marca": null}': (None, None),
        '{"edad": {"edad": [1]}, "id_marca": 1}': (None, 1),
        '{"EDAD": 41, "nota": "a \\"quoted\\" {brace}"}': (None, None),
        '{"edad": 5, "edad": 5}': (5, None),
        "{}": (None, None),
    }
    parsed_df = parse_request_bodies(
        spark,
        [
            f' {{"other": 1,\n "instances": [{", ".join(expected_by_instance)}]}}\n',
            '{"instances": []}',
        ],
    )
    actual = collect_sorted_tuples(
        explode_instances(parsed_df), "instance_no", "edad", "id_marca"
    )
    assert actual == [
        (instance_no, *values)
        for instance_no, values in enumerate(expected_by_instance.values())
    ]
    assert rejected_requests(parsed_df).isEmpty()


def test_malformed_body_rejects_entire_request(spark):
    bodies = [
        None,
        "",
        "null",
        '{"instances": [{"edad": 1}, {"edad":',
        '{"instances": [{"edad": 1}]',
        '{"instances": [{"edad": 1}]} trailing',
        '{"instances": [{"edad": 1}]}, {}',
        '{"instances": [{"edad": 1}]}]}',
        '{"instances": [{"edad": 1}], "other": tru}',
        '{"instances": [{"edad": 1}, 7]}',
        '{"instances": [{"edad": 1}, null]}',
        '{"instances": [{"edad": 1}, "{}"]}',
        '{"instances": [{"edad": 1}, [{}]]}',
        '{"instances": {"edad": 1}}',
        '{"Instances": [{"edad": 1}]}',
        "{'instances': [{'edad': 1}]}",
        '[{"instances": [{"edad": 1}]}]',
        *UNBALANCED_BODIES,
    ]
    parsed_df = parse_request_bodies(spark, bodies)
    assert collect_sorted_tuples(
        rejected_requests(parsed_df), "request_id", "request_body"
    ) == list(enumerate(bodies))
    assert explode_instances(parsed_df).isEmpty()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    path = write_rows(
        tmp_path / "visits.parquet", [make_visit(1, 1, 1)], VISIT_SCHEMA[:-1]
    )
    with pytest.raises(MissingColumnError, match="tamanio_ciudad"):
        read_visits(spark, path)


def test_write_table_overwrites_only_on_success_and_keeps_backup(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(PySparkException, match="stopped"):
        write_table(
            spark.range(5).selectExpr("bigint(raise_error('stopped')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 2
    assert write_table(spark.range(3), str(tmp_path), "numbers").count() == 3
    (backup_path,) = tmp_path.glob("_replaced/*/numbers")
    assert spark.read.parquet(str(backup_path)).count() == 2


def test_write_partitions_overwrites_only_matching_partitions(spark, tmp_path):
    for rows in ([(1, "old"), (2, "old")], [(2, "new"), (3, "new")]):
        write_partitions(
            create_small_table(spark, rows, PAIRS), str(tmp_path), "pairs", "key"
        )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "pairs")), "key", "text"
    ) == [(1, "old"), (2, "new"), (3, "new")]


@pytest.mark.parametrize("name", ["", "..", "../elsewhere"])
def test_write_table_rejects_empty_name_and_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a plain"):
        write_table(spark.range(1), str(tmp_path), name)


def test_keyed_table_upserts_deletes_and_compacts(spark, tmp_path):
    def make_df(*pairs):
        return create_small_table(spark, pairs, PAIRS)

    table = KeyedTable(
        spark,
        str(tmp_path),
        PAIRS,
        ["key"],
        make_df((1, "a"), (1, "b"), (2, "c")),
        merge_after=3,
    )
    table.upsert(make_df((1, "d"), (3, "e")), 0)
    table.upsert(make_df((3, "f"), (3, "g")), 1, remove=make_df((2, None), (3, None)))
    table.upsert(make_df((1, "replayed")), 1)
    (tmp_path / "0000000002-0000000002").mkdir()
    assert table.next_version() == 2
    assert collect_sorted_tuples(table.read()) == [(1, "d"), (3, "f"), (3, "g")]

    table.upsert(make_df((2, "h")), 2)
    assert collect_sorted_tuples(table.read()) == [
        (1, "d"),
        (2, "h"),
        (3, "f"),
        (3, "g"),
    ]
    assert all("0000000000-0000000002" in file for file in table.read().inputFiles())
    assert collect_sorted_tuples(table.read(before=1)) == [(1, "d"), (2, "c"), (3, "e")]


def test_compaction_skips_large_run_and_key_filter_is_pushed_down(
    spark, tmp_path, capsys
):
    table = KeyedTable(spark, str(tmp_path), PAIRS, ["key"], merge_after=2)
    for version, num_rows in enumerate((5000, 3, 4)):
        table.upsert(
            spark.range(num_rows, numPartitions=1).selectExpr(
                "id AS key", f"'v{version}' AS text"
            ),
            version,
        )
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        f"{0:010}-{0:010}",
        f"{1:010}-{2:010}",
    }
    matched_df = table.read(
        only=build_key_filter(
            create_small_table(spark, [(2,), (4000,), (4000,), (9000,)], "key bigint"),
            "key",
        )
    )
    matched_df.explain("formatted")
    assert "GreaterThanOrEqual(key,4000)" in capsys.readouterr().out
    assert collect_sorted_tuples(matched_df) == [(2, "v2"), (4000, "v0")]


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = stage_as_parquet(spark.range(2))
    with pytest.raises(RuntimeError), short_lived_scratch(spark):
        (scoped_df,) = map_concurrently(spark, checkpoint, [spark.range(3)])
        files = scoped_df.inputFiles()
        raise RuntimeError("made-up failure")
    assert files and not any(exists(spark, file) for file in files)
    assert outer_df.count() == 2


def test_staging_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    assert all(
        str(tmp_path) in file
        for file in stage_as_parquet(session.range(3)).inputFiles()
    )


def test_fetch_rejects_table_over_row_limit(spark):
    with pytest.raises(ValueError, match="at most"):
        fetch(spark.range(MAX_SMALL_ROWS + 1))
