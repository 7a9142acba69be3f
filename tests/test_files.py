"""End-to-end tests from CSV input to reports. All crew, remarks and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import os
import random
from pathlib import Path

import pytest

from crewbalance import cli
from crewbalance.definitions import definition
from crewbalance.jobs.loading import reports_from_raw_files
from crewbalance.sources.stored import StoredTable
from crewbalance.sources.tables import FEED_HEADERS
from tests.support import assert_matches_sql, collect_sorted_tuples

HEADER = ";".join(FEED_HEADERS["schedule"])
SCHEDULE_CSV = f"""\
{HEADER};NOTE
31/01/2025;XX100;J;XX-AAA;320;AAA;BBB;06:00;07:25;06:05;07:30;01:25;2;01 CPT 1000001 ADA;"late; ""fog"" "
;;;;;;;;;;;;;02 FO 0000002 BEN;NA
"""
ROSTER_CSV = """\
YEAR;MONTH;ID;NAME;BASE;AC;POS;key;Desk No.
2025;01;1000001;ADA;A AA;320;CPT;k1;7
2025;1;0000002;BEN;AAA;320;FO;k2;
"""
STATUS = "ID;MONTH;YEAR;STATUS\n0000002;1;2025;INS\n"


def write_files(directory: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_report_lines(output_dir: Path, name: str) -> list[str]:
    return [
        line
        for part in sorted((output_dir / name).glob("*.csv"))
        for line in part.read_text("utf-8").splitlines()
    ]


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(
        tmp_path / "in",
        {"schedule.csv": SCHEDULE_CSV, "roster.csv": ROSTER_CSV, "status.csv": STATUS},
    )


def test_missing_source_file_fails_and_logs_filename(spark, source, tmp_path, caplog):
    assert (
        cli.main(["reports", source, str(tmp_path / "out"), "--status", "nowhere.csv"])
        == 1
    )
    assert "nowhere.csv" in caplog.text


@pytest.mark.parametrize("feed", FEED_HEADERS)
@pytest.mark.parametrize(
    ("line", "fault"),
    [('1;"02 FO 2999999 BEN', "a quoted cell"), (";" * 20, "more than")],
)
def test_malformed_line_fails_and_logs_filename_and_line_number(
    source, tmp_path, caplog, spark, feed, line, fault
):
    header = ";".join(FEED_HEADERS[feed])
    write_files(
        Path(source),
        {
            f"{feed}-2.csv": "\n".join(
                [header, "", '1;"fine\nbreak"', *["1;2"] * 5, line, *["1;2"] * 990]
            )
        },
    )
    assert cli.main(["reports", source, str(tmp_path / "out")]) == 1
    assert f"{feed}-2.csv, line 10: {fault}" in caplog.text
    assert not (tmp_path / "out").exists()


def test_queries_can_be_listed_and_run_by_name(spark, awkward, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "crew_history" in capsys.readouterr().out
    assert cli.main(["query", "crew_history", awkward, str(tmp_path / "spells")]) == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "spells")),
        awkward,
        definition("crew_history"),
    )
    assert cli.main(["query", "crew_history", awkward, str(tmp_path / "spells")]) == 1
    assert (
        cli.main(
            [
                "query",
                "crew_history",
                str(tmp_path / "nowhere"),
                str(tmp_path / "other"),
            ]
        )
        == 1
    )


def test_files_option_sets_side_output_directory(spark, awkward, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "read_status_files",
                awkward,
                str(tmp_path / "rows"),
                "--files",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert StoredTable(spark, str(tmp_path / "loaded_status")).version == 1
