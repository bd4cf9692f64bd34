"""Tests for reading CSV exports. The malformed files are synthetic."""

import csv
import gzip
import random

import pytest

from tests.comparing import assert_same_rows, to_sorted_tuples
from tests.tables import make_dirty_tables
from wardhouse.errors import InvalidInputError, MissingInputError
from wardhouse.operators.relational import create_literal_df
from wardhouse.plans.load import REJECTED_RECORDS_TABLE, load_raw_export
from wardhouse.queries import warehouse as queries
from wardhouse.sources import csv_lines
from wardhouse.sources.concept_map import read_concept_map
from wardhouse.sources.csv_export import CsvFiles, read_raw_csv
from wardhouse.sources.store import open_tables


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_loads_columns_as_strings_and_creates_tables_only_for_present_files(
    spark, tmp_path
):
    export_dir = write_files(
        tmp_path / "export",
        {
            "one/patients.csv": "Id,Born\n007,1999-12-31\n008\n",
            "two and three/patients.csv": "BORN,id,zip\r\n,009,01234\r\n",
            "notes.csv": "note\nignored\n",
        },
    )
    result = load_raw_export(spark, export_dir, str(tmp_path / "raw"))
    assert to_sorted_tuples(result.report) == [
        ("patients", 2, 2, 1, 4),
        ("total", 2, 2, 1, 4),
    ]
    raw_tables = open_tables(spark, str(tmp_path / "raw"))
    assert set(raw_tables) == {"patients", REJECTED_RECORDS_TABLE}
    assert to_sorted_tuples(raw_tables["patients"], "id", "born", "zip") == [
        ("007", "1999-12-31", None),
        ("009", None, "01234"),
    ]
    assert to_sorted_tuples(
        raw_tables[REJECTED_RECORDS_TABLE], "table_name", "record"
    ) == [("patients", "008")]


def test_reload_drops_tables_from_previous_load(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    load_raw_export(
        spark, write_files(tmp_path / "first", {"devices.csv": "a\n1\n"}), raw_dir
    )
    load_raw_export(
        spark, write_files(tmp_path / "second", {"payers.csv": "a\n2\n"}), raw_dir
    )
    assert set(open_tables(spark, raw_dir)) == {"payers", REJECTED_RECORDS_TABLE}


def test_missing_folder_raises_and_empty_folder_loads(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no CSV export"):
        load_raw_export(spark, str(tmp_path / "nowhere"), str(tmp_path / "raw"))
    result = load_raw_export(spark, str(tmp_path), str(tmp_path / "raw"))
    assert to_sorted_tuples(result.report) == [("total", 0, 0, 0, 0)]


def test_folder_load_matches_load_from_file_contents_table(
    spark, tmp_path, awkward_dir
):
    files = {
        row["file_path"]: row["content"] for row in make_dirty_tables()["export_files"]
    }
    result = load_raw_export(
        spark, write_files(tmp_path / "export", files), str(tmp_path / "raw")
    )
    assert to_sorted_tuples(result.report) == to_sorted_tuples(
        queries.load_raw_export(spark, awkward_dir)
    )


@pytest.mark.parametrize(("line_end", "separator"), [("\n", ","), ("\r\n", "|")])
def test_parses_records_across_file_split_boundaries(
    spark, settings, tmp_path, line_end, separator
):
    rng = random.Random(11)
    tokens = ["a", "é", " ", ",", "|", '"', "\n", "\r\n", "\n\n", "\\", "NULL"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3)]
        for _ in range(400)
    ]
    rows.insert(200, ["longer than several splits", "line\n" * 500, "end"])
    with open(tmp_path / "file.csv", "w", newline="", encoding="utf-8-sig") as file:
        writer = csv.writer(file, lineterminator=line_end, delimiter=separator)
        writer.writerows([["A", "two\nlines", "a"], *rows])
    settings({"spark.sql.files.maxPartitionBytes": "400"})
    df = read_raw_csv(spark, str(tmp_path / "file.csv"), separator)
    assert df.columns == ["a", "two\nlines", "a_3"]
    expected = [[field or None for field in row] for row in rows]
    assert_same_rows(df.collect(), expected)

    file = ("devices.csv", (tmp_path / "file.csv").read_bytes().decode())
    contents_df = create_literal_df(spark, [file], "file_path string, content string")
    parsed_df = CsvFiles.from_contents(contents_df, separator=separator).table(
        "devices", df.columns
    )
    assert_same_rows(parsed_df.collect(), expected)


def test_stray_and_unclosed_quotes_do_not_merge_records(spark, tmp_path):
    files = {"devices.csv": 'a,b\n1,5" tall\n2,"x\ny"\n3,6" wide\n4,"open\n5,z\n'}
    contents_df = create_literal_df(
        spark, files.items(), "file_path string, content string"
    )
    expected = [('"open',), ('5" tall',), ('6" wide',), ("x\ny",), ("z",)]
    folder = write_files(tmp_path, files)
    for source in (
        CsvFiles.from_contents(contents_df),
        CsvFiles.from_folder(spark, folder),
    ):
        assert to_sorted_tuples(source.table("devices", ["b"])) == expected


def test_trailing_quote_does_not_start_multiline_record(spark, tmp_path):
    files = {"devices.csv": 'a,b\n1,5"\n2,x\n3,y\n4,6"\n5,z\n'}
    contents_df = create_literal_df(
        spark, files.items(), "file_path string, content string"
    )
    folder = write_files(tmp_path, files)
    for source in (
        CsvFiles.from_contents(contents_df),
        CsvFiles.from_folder(spark, folder),
    ):
        assert to_sorted_tuples(source.table("devices", ["b"])) == list(
            zip(['5"', '6"', "x", "y", "z"])
        )


def test_table_is_parsed_directly_from_its_own_files(spark, tmp_path):
    files = {"devices.csv": 'a\n"x\ny"\n', "payers.csv": "a\n1\n"}
    source = CsvFiles.from_folder(spark, write_files(tmp_path, files))
    write_files(tmp_path, {"devices.csv": 'a\n"v\nw"\n'})
    (tmp_path / "payers.csv").unlink()
    assert to_sorted_tuples(source.table("devices", ["a"])) == [("v\nw",)]


def test_quote_open_past_max_length_does_not_merge_records(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_lines, "MAX_RECORD_CHARS", 500)
    settings({"spark.sql.files.maxPartitionBytes": "300"})
    write_files(tmp_path, {"file.csv": 'a,b\n0,"open\n' + "1,x\n" * 200 + '2,shut"\n'})
    assert read_raw_csv(spark, str(tmp_path)).count() == 202


def test_reads_gzip_compressed_file(spark, tmp_path):
    (tmp_path / "file.csv.gz").write_bytes(gzip.compress(b'a,b\n1,"x\ny"\n'))
    assert to_sorted_tuples(read_raw_csv(spark, str(tmp_path))) == [("1", "x\ny")]


CONCEPT_MAP_HEADER = (
    "TARGET_CONCEPT_ID,source_code,invalid_reason,source_vocabulary_id\n"
)


def test_reads_concept_map_by_column_name_with_string_codes(spark, tmp_path):
    write_files(tmp_path, {"map.csv": CONCEPT_MAP_HEADER + "8589934592,007,,CCAM\n"})
    concept_map = read_concept_map(spark, str(tmp_path / "map.csv"))
    assert to_sorted_tuples(concept_map) == [
        ("007", "CCAM", None, 2**33, None, None, None, None)
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (CONCEPT_MAP_HEADER + "12a,007,,CCAM\n", InvalidInputError),
        ("source_code\n007\n", MissingInputError),
    ],
)
def test_rejects_invalid_concept_map(spark, tmp_path, content, error):
    write_files(tmp_path, {"map.csv": content})
    with pytest.raises(error):
        read_concept_map(spark, str(tmp_path / "map.csv"))
