"""End-to-end CLI tests, from synthetic CSV files to a persisted analysis table."""

from __future__ import annotations

import inspect

import pytest

from basketry.cli import COMMANDS, main
from basketry.schemas import ENTITIES
from basketry.sources.warehouse import create_scratch_warehouse
from tests.comparing import to_multiset
from tests.snapshots import write_files

RECORDS = {
    "orders": "1,10,prior,1,0,08,\n2,10,train,2,3,17,7.0",
    "order_products__prior": "1,100,1,0",
    "order_products__train": "2,100,1,1",
    "products": "100,Green tea,1,1",
    "aisles": "1,tea",
    "departments": "1,pantry",
}


@pytest.mark.parametrize("name", COMMANDS)
def test_command_matches_job_signature_and_prints_help(name, capsys):
    job, arguments = COMMANDS[name]
    inspect.signature(job).bind(
        "spark", **dict.fromkeys(arguments.replace("--", "").split())
    )
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"usage: basketry {name}" in capsys.readouterr().out


def test_builds_reports_analyses_and_sample_from_landing_files(
    spark, warehouse, tmp_path, capsys
):
    files = {
        f"{e.name}.csv": f"{','.join(e.schema.names)}\n{RECORDS[e.name]}"
        for e in ENTITIES
    }
    landing_dir = write_files(tmp_path / "landing", files)
    lake_dir = str(tmp_path / "lake")
    sample_db = create_scratch_warehouse(spark).name
    main(["watch-landing", landing_dir, lake_dir])
    main(["load", lake_dir, warehouse.name, "--strict"])
    main(["analyze", warehouse.name, "headline_totals"])
    main(["sample", warehouse.name, sample_db, "--share", "1"])
    main(["report", sample_db])
    main(["user-orders", warehouse.name, "10"])
    assert to_multiset(spark.table(f"{warehouse.name}.headline_totals")) == to_multiset(
        [(2, 1, 2, 50.0)]
    )
    report_df = spark.table(f"{sample_db}.rpt_reordered_percentage")
    assert to_multiset(report_df) == to_multiset([(100, 50.0, "Green tea", 2)])
    assert "|train " in capsys.readouterr().out


def test_missing_table_prints_error_and_exits_nonzero(warehouse, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["report", warehouse.name])
    assert "no table fact_order has been published" in capsys.readouterr().err
