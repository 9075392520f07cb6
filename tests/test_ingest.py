"""Each CSV file is ingested into the lake atomically and losslessly. All test data is synthetic."""

from __future__ import annotations

import csv
import io
import itertools
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from basketry.errors import BasketryError
from basketry.functions.csv_fields import infer_field_kinds, mask_digits, split_record
from basketry.plans.ingest import INGEST_REPORT, ingest
from basketry.quality.csv_files import find_bad_lines
from basketry.schemas import AISLES, DEPARTMENTS, ORDERS
from basketry.sources.archive import ARCHIVE_SCHEMA, to_archived_name, restore_files
from basketry.sources.lake import Lake, raw_zone
from basketry.sources.landing import Landing
from basketry.sources.scratch import create_local_dataframe
from basketry.sources.store import Draft
from basketry.streaming.arrivals import arrival_summary, ingest_arrivals
from basketry.streaming.runner import run_available_now
from tests.comparing import to_multiset
from tests.measuring import measure_work
from tests.snapshots import EDGE_NAMES, write_files

HEADER = "aisle_id,aisle\n"


@pytest.fixture
def lake_folder(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def ingest_files(spark, tmp_path_factory, lake_folder):
    def run_ingest(files, entities=(AISLES,)):
        landing = write_files(tmp_path_factory.mktemp("landing"), files)
        report = ingest(spark, landing, lake_folder, entities)
        return {
            row.file_name: (row.status, row.rows_loaded) for row in report.collect()
        }

    return run_ingest


def test_maps_columns_by_header_and_preserves_text(spark, ingest_files, lake_folder):
    names = [name for name in EDGE_NAMES if name is not None]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("aisle", "aisle_id"), *((name, 1) for name in names)]
    )
    files = {
        "a/aisles.csv": buffer.getvalue(),
        "b/aisles.csv": f'{HEADER}08,\n\n"-3",""\n,no id',
        "orders.csv": ",".join(ORDERS.schema.names)
        + "\n1,2,,1,0,08,\n2,2,prior,2,0,9,7.5\n",
    }
    ingest_files(files, [AISLES, ORDERS])
    lake = Lake(spark, lake_folder)
    expected = [*((1, name) for name in names), (8, ""), (-3, ""), (None, "no id")]
    assert to_multiset(lake.read(AISLES)) == to_multiset(expected)
    assert to_multiset(lake.read(ORDERS)) == to_multiset(
        [(1, 2, "", 1, 0, 8, None), (2, 2, "prior", 2, 0, 9, 7.5)]
    )
    assert all("/raw/aisles/" in file for file in lake.read(AISLES).inputFiles())


def test_rejects_invalid_files_entirely_and_loads_valid_files(
    spark, ingest_files, lake_folder
):
    cases = {
        "good/aisles.csv": (f"{HEADER}1,tea\n1,tea\n", "loaded", 2),
        "bare/aisles.csv": (HEADER, "loaded", 0),
        "good/aisles.txt": (f"{HEADER}2,tea\n", "bad_name", 0),
        "empty/aisles.csv": ("", "bad_header", 0),
        "renamed/aisles.csv": ("aisle_id,name\n3,tea\n", "bad_header", 0),
        "word/aisles.csv": (f"{HEADER}4,tea\nfive,tea\n", "bad_record", 0),
        "fraction/aisles.csv": (f"{HEADER}4,tea\n1.5,tea\n", "bad_record", 0),
        "quote/aisles.csv": (f'{HEADER}4,tea\n5,"tea\n', "bad_record", 0),
    }
    report = ingest_files({name: text for name, (text, *_) in cases.items()})
    assert report == {name: case[1:] for name, case in cases.items()}
    assert to_multiset(Lake(spark, lake_folder).read(AISLES)) == to_multiset(
        [(1, "tea")] * 2
    )


def test_batch_streaming_and_line_validation_agree_on_unusual_file_names(
    spark, tmp_path
):
    valid_csv = f"{HEADER}1,tea\n"
    cases = {
        "_late/aisles.csv": (valid_csv, "loaded"),
        ".b/aisles.csv": (valid_csv, "loaded"),
        "deep/_er/a b%+[1]=é/aisles.csv": (valid_csv, "loaded"),
        "c/part-00001": (valid_csv, "bad_name"),
        "c/part-00002": (valid_csv, "bad_name"),
        "unmarked/aisles.csv/part-00000": (valid_csv, "bad_name"),
        "_aisles.txt": (valid_csv, "bad_name"),
        "marked/aisles.csv": (f"\ufeff{valid_csv}", "bad_header"),
        "marked_unended/aisles.csv": (f"\ufeff{valid_csv.strip()}", "bad_header"),
    }
    part_files = {
        "_PIECES": "",
        "part-0": valid_csv,
        "part-1": "2,tea\n",
        "_SUCCESS": "",
    }
    landing = write_files(
        tmp_path / "landing", {name: text for name, (text, _) in cases.items()}
    )
    write_files(tmp_path / "landing" / "large" / "aisles.csv", part_files)
    expected = [
        ("large/aisles.csv", "loaded"),
        *((name, case[1]) for name, case in cases.items()),
    ]

    ingest(spark, landing, str(tmp_path / "batch"))
    run_available_now(ingest_arrivals(spark, landing, str(tmp_path / "stream")))
    for lake_path in (str(tmp_path / "batch"), str(tmp_path / "stream")):
        report = raw_zone(spark, lake_path).read(INGEST_REPORT)
        assert to_multiset(report.select("file_name", "status")) == to_multiset(
            expected
        )
        assert to_multiset(arrival_summary(spark, lake_path)) == to_multiset(
            [("aisles", 4, 2, 5), (None, 0, 4, 0)]
        )
    bad_lines = find_bad_lines(Landing(spark, landing).numbered_lines()).select(
        "file_name", "reason"
    )
    assert to_multiset(bad_lines) == to_multiset(
        [case for case in expected if case[1] == "bad_header"]
    )


def test_raises_on_csv_file_that_spark_cannot_read(spark, tmp_path):
    landing = Landing(spark, write_files(tmp_path, {"_notes.csv": "a,b\n"}))
    with pytest.raises(BasketryError, match="_notes.csv"):
        landing.numbered_lines()


def test_records_are_not_shuffled_and_rejected_files_are_read_once(
    spark, ingest_files, as_if_huge
):
    records = "".join(f"{n},{n}\n" for n in range(1_000))
    headers = {"a": HEADER, "b": "aisle,aisle_id\n", "refused": "id,name\n"}
    files = {
        f"{folder}/aisles.csv": header + records for folder, header in headers.items()
    }
    metrics = measure_work(spark, lambda: ingest_files(files))
    assert metrics.shuffled < 50 and 5_000 < metrics.read < 5_050


def test_converts_files_in_bounded_batches_without_collecting_report(
    spark, tmp_path, monkeypatch
):
    files = {f"{n}/aisles.csv": f"{HEADER}{n},tea\n" for n in range(3)}
    files |= {f"{n}/aisles.csv": f"aisle,aisle_id\ntea,{n}\n" for n in range(3, 5)}
    landing = write_files(tmp_path / "landing", files | {"notes.txt": "no records"})
    dataframe_cls = type(spark.range(0))
    lake_paths = [str(tmp_path / "batch"), str(tmp_path / "stream")]
    original_collect = dataframe_cls.collect

    def guarded_collect(df):
        assert "file_name" not in df.columns
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", guarded_collect)
    ingest(spark, landing, lake_paths[0])
    monkeypatch.setattr("basketry.plans.ingest.MOST_FILES_PER_SCAN", 2)
    monkeypatch.setattr("basketry.streaming.arrivals.MOST_FILES_PER_BATCH", 4)
    ingest(spark, landing, lake_paths[0])
    run_available_now(ingest_arrivals(spark, landing, lake_paths[1]))
    for lake_path in lake_paths:
        aisles = Lake(spark, lake_path).read(AISLES)
        write_ids = aisles.select(
            F.regexp_extract(F.input_file_name(), "write_id=([^/]+)", 1)
        )
        assert sorted(to_multiset(write_ids).values()) == [1, 2, 2]
        assert to_multiset(aisles) == to_multiset([(n, "tea") for n in range(5)])
        assert to_multiset(arrival_summary(spark, lake_path)) == to_multiset(
            [("aisles", 5, 0, 5), (None, 0, 1, 0)]
        )


def test_entity_without_valid_files_keeps_existing_rows(
    spark, ingest_files, lake_folder
):
    ingest_files({"aisles.csv": f"{HEADER}1,first\n"})
    ingest_files({"aisles.csv": f"{HEADER}two,second\n"}, [AISLES, DEPARTMENTS])
    lake = Lake(spark, lake_folder)
    assert (
        to_multiset(lake.read(AISLES)) == to_multiset([(1, "first")])
        and lake.read(DEPARTMENTS).isEmpty()
    )


def test_validates_whole_file_across_input_splits(
    spark, configure, tmp_path, lake_folder
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    records = "".join(f"{n},aisle {n}\n" for n in range(300))
    files = {
        "a/aisles.csv": HEADER + records,
        "b/aisles.csv": f"{HEADER}{records}x,y\n{records}",
    }
    landing = write_files(tmp_path / "landing", files)
    report = ingest(spark, landing, lake_folder, [AISLES])
    assert to_multiset(report.select("status", "rows_loaded")) == to_multiset(
        [("loaded", 300), ("bad_record", 0)]
    )
    loaded = Lake(spark, lake_folder).read(AISLES)
    assert to_multiset(loaded) == to_multiset([(n, f"aisle {n}") for n in range(300)])
    bad_lines = find_bad_lines(Landing(spark, landing).numbered_lines())
    assert to_multiset(bad_lines) == to_multiset(
        [("b/aisles.csv", 302, "bad_number", "aisle_id", "x,y")]
    )


def test_rerun_overwrites_data_and_rolls_back_on_failure(
    spark, ingest_files, lake_folder, monkeypatch
):
    ingest_files({"aisles.csv": f"{HEADER}1,first\n"})
    ingest_files({"aisles.csv": f"{HEADER}2,second\n"})
    original_replace = Draft.replace

    def fail_on_departments(draft, name, df):
        if name == DEPARTMENTS.name:
            raise OSError("disk full")
        return original_replace(draft, name, df)

    monkeypatch.setattr(Draft, "replace", fail_on_departments)
    with pytest.raises(OSError, match="disk full"):
        files = {
            "aisles.csv": f"{HEADER}3,third\n",
            "departments.csv": "department_id,department",
        }
        ingest_files(files, [AISLES, DEPARTMENTS])
    assert to_multiset(Lake(spark, lake_folder).read(AISLES)) == to_multiset(
        [(2, "second")]
    )


def test_archive_restore_preserves_lines_and_prevents_path_traversal(
    spark, tmp_path, lake_folder
):
    names = ["plain/aisles.csv", "../up/aisles.csv", "_a b%+*:é/aisles.csv"]
    lines = [HEADER.strip(), *(f"{n}, padded " for n in range(25))]
    archive_rows = [
        (name, *line) for name in names for line in enumerate(lines, start=1)
    ]
    landing = tmp_path / "outer" / "landing"
    restore_files(
        create_local_dataframe(spark, archive_rows[::-1], ARCHIVE_SCHEMA),
        str(landing),
        piece_lines=10,
    )
    assert [path.name for path in Path(landing).parent.iterdir()] == ["landing"]
    restored = Landing(spark, str(landing)).numbered_lines()
    assert to_multiset(
        restored.withColumn("file_name", to_archived_name("file_name"))
    ) == to_multiset(archive_rows)
    report = ingest(spark, str(landing), lake_folder, [AISLES])
    assert to_multiset(report.select("status", "rows_loaded")) == to_multiset(
        [("loaded", 25)] * 3
    )


def test_split_record_parses_valid_csv_and_returns_null_otherwise(spark):
    lines = [
        "".join(chars)
        for n in range(1, 8)
        for chars in itertools.product('a,"', repeat=n)
    ]
    df = create_local_dataframe(spark, [(line,) for line in lines], "line string")
    for line, fields in df.select("line", split_record(F.col("line"))).collect():
        (lenient_fields,) = csv.reader([line])
        quoting_variants = [
            [
                '"' + field.replace('"', '""') + '"',
                *([field] if set(field) <= {"a"} else []),
            ]
            for field in lenient_fields
        ]
        is_valid = line in map(",".join, itertools.product(*quoting_variants))
        assert fields == (lenient_fields if is_valid else None), line


def test_mask_digits_preserves_inferred_field_kinds(spark):
    tokens = ["7", "-", ".", ",", '"', "x", "9" * 18, str(2**63), "0" * 19]
    lines = [("".join(sequence),) for sequence in itertools.product(tokens, repeat=4)]
    line = F.col("line")
    kinds_match = infer_field_kinds(line).eqNullSafe(
        infer_field_kinds(mask_digits(line))
    )
    assert (
        not create_local_dataframe(spark, lines, "line string")
        .filter(~kinds_match)
        .collect()
    )
