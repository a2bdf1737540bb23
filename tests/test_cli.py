from __future__ import annotations

from pathlib import Path
from shutil import copytree

import pytest

from shelfwork.cli import main
from shelfwork.model import TABLES
from shelfwork.storage.warehouse import Warehouse
from tests.comparison import assert_rows
from tests.golden import GOLDEN_DUMP, P1, P2, P3, write_dump


def read_csv_lines(report_dir: Path) -> list[str]:
    """Return the CSV header followed by the data lines of all part files, in filename order."""
    parts = [part.read_text().splitlines() for part in sorted(report_dir.glob("*.csv"))]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_ingest_merge_query_report_and_rollback(spark, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "catalog")
    reports_dir = str(tmp_path / "reports")
    main(
        [
            "ingest",
            "--input",
            write_dump(tmp_path / "dump.gz"),
            "--warehouse",
            warehouse_dir,
        ]
    )
    recrawl_path = write_dump(tmp_path / "new.txt", "\n\nId: 6\nASIN: ZZZZZZZZZZ")
    main(["merge", "--input", recrawl_path, "--warehouse", warehouse_dir])
    capsys.readouterr()

    main(
        [
            "sql",
            "--warehouse",
            warehouse_dir,
            "SELECT max(total_similar) AS most FROM similar_count",
        ]
    )
    assert "|   5|" in capsys.readouterr().out
    main(
        [
            "dashboard",
            "--warehouse",
            warehouse_dir,
            "--product",
            P1,
            "--output",
            reports_dir,
        ]
    )
    assert "| 2001-07-04|       3.5|" in capsys.readouterr().out
    assert len(list((tmp_path / "reports" / "dashboard_1").iterdir())) == 8

    main(
        [
            "sql",
            "--warehouse",
            warehouse_dir,
            "--version=1",
            "SELECT count(*) AS many FROM products",
        ]
    )
    assert "|   6|" in capsys.readouterr().out
    main(["roll-back", "--warehouse", warehouse_dir, "1"])
    main(["versions", "--warehouse", warehouse_dir])
    assert capsys.readouterr().out.endswith("1 (served)\n2\n")


def test_load_via_csv_matches_direct_ingest(spark, tmp_path, configure):
    configure({"spark.sql.files.maxRecordsPerFile": 3})
    exports_dir = str(tmp_path / "exports")
    warehouse_dir = str(tmp_path / "catalog")
    main(
        ["to-csv", "--input", write_dump(tmp_path / "dump.gz"), "--output", exports_dir]
    )
    copytree(f"{exports_dir}/export_1", f"{exports_dir}/export_2")
    main(["load-csv", "--input", exports_dir, "--warehouse", warehouse_dir])
    row_counts = list(zip(TABLES, [6, 6, 5, 12, 8, 5]))
    expected = [
        (export, *count) for export in ("export_1", "export_2") for count in row_counts
    ]
    assert_rows(Warehouse.open(spark, warehouse_dir).row_counts(), expected)

    dashboard_args = [
        "dashboard",
        f"--product={P1}",
        f"--output={tmp_path}",
        "--format=csv",
        "--top=3",
    ]
    with pytest.raises(SystemExit, match="several catalogs"):
        main([*dashboard_args, "--warehouse", warehouse_dir])
    with pytest.raises(SystemExit, match="holds CSV exports"):
        main(
            [
                "merge",
                "--input",
                str(tmp_path / "dump.gz"),
                "--warehouse",
                warehouse_dir,
            ]
        )
    main([*dashboard_args, "--warehouse", warehouse_dir, "--export", "export_2"])
    main(
        [
            "ingest",
            "--input",
            str(tmp_path / "dump.gz"),
            "--warehouse",
            str(tmp_path / "direct"),
        ]
    )
    main([*dashboard_args, "--warehouse", str(tmp_path / "direct")])
    csv_reports, direct_reports = (
        {
            report_dir.name: read_csv_lines(report_dir)
            for report_dir in (tmp_path / f"dashboard_{n}").iterdir()
        }
        for n in (1, 2)
    )
    assert csv_reports == direct_reports and len(direct_reports) == 8
    assert direct_reports["better_selling_similar"] == [
        "asin,similar_asin",
        f"{P1},{P2}",
        f"{P1},{P3}",
    ]
    assert (
        "2001-07-04,3.5" in direct_reports["daily_rating"]
        and len(direct_reports["best_reviews"]) == 4
    )


def test_malformed_dump_exits_with_error_message(spark, tmp_path):
    dump_path = write_dump(
        tmp_path / "dump.gz", GOLDEN_DUMP.replace("Id:   3", "Id: three")
    )
    with pytest.raises(SystemExit, match="bad_id"):
        main(["ingest", "--input", dump_path, "--warehouse", str(tmp_path / "catalog")])
    with pytest.raises(SystemExit, match="no load"):
        main(["sql", "--warehouse", str(tmp_path / "catalog"), "SELECT 1"])


def test_named_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    main(
        ["query", "audit_load", "--data", odd_dir, "--output", str(tmp_path / "audit")]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).first().n_products == 60
