"""Tests for visitor erasure beyond the curated table. All visitor IDs are synthetic."""

import json
import shutil
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq

from eventlake.cli import EXIT_FOLDERS_REMAIN, main
from eventlake.plans.erasure import erase_from_landing_zone
from eventlake.streaming.ingest import RecordRouter
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    TUE,
    LocalLake,
    make_dataframe,
    record,
    stopped_while_moving,
)

ERASURE_REQUEST = {"tenant_id": "A", "visitor": "leaver"}


def test_erasure_removes_visitor_from_all_table_files(spark, tmp_path, capsys):
    lake = LocalLake(spark, str(tmp_path))

    def run_cli(command: str, *options: str) -> int:
        return main([command, lake.root, *options])

    def find_tables_containing(visitor: str) -> set[str]:
        contents = {path: path.read_text() for path in tmp_path.rglob("*.json")}
        for path in tmp_path.rglob("*=*/*.parquet"):
            contents[path] = str(pq.ParquetFile(path).read().to_pylist())
        return {
            str(path).partition("=")[0]
            for path, text in contents.items()
            if visitor in text
        }

    for visitor, event_type in product(["leaver", "stayer"], ["click", "purchase"]):
        lake.put(
            MON,
            "A",
            record("A", visitor[0] + event_type, kind=event_type, visitor=visitor),
        )
    late_records = [
        record("A", "late", visitor=visitor) for visitor in ("leaver", "stayer")
    ]
    lake.put(
        TUE, "A", record("A", "alone", TUE, visitor="leaver"), json.dumps(late_records)
    )
    for command in ("run", "flatten", "quarantine"):
        run_cli(command, "--days", f"{MON}..{TUE}")
    for job in ("versions", "routes"):
        run_cli("watch", "--job", job)
    for job in ("sessions", "click-purchases"):
        run_cli("watch", "--job", job, "--source", lake.events.path)
    all_tables = find_tables_containing("stayer")
    assert len(all_tables) == 9 and find_tables_containing("leaver") == all_tables

    lake.store_flat("erasure_requests", ERASURE_REQUEST)
    assert run_cli("erase", "--landed") == EXIT_FOLDERS_REMAIN
    for folder in capsys.readouterr().out.splitlines():
        shutil.rmtree(tmp_path / Path(folder).relative_to(tmp_path))
    assert run_cli("erase") == 0
    assert (find_tables_containing("leaver"), find_tables_containing("stayer")) == (
        set(),
        all_tables,
    )
    assert RecordRouter(spark, f"{lake.live}/routes").read().count() == 3
    assert sorted_rows(spark.read.parquet(lake.quarantine).select("record_no")) == [
        (2,)
    ]


def test_landing_erasure_preserves_file_names_and_other_lines_after_crash(spark, lake):
    erased, retained = (
        json.dumps(record("A", "e1", visitor=visitor)) for visitor in ("leaver", "],\\")
    )
    other_lines = [
        "",
        "{broken",
        json.dumps(record("B", "e1", visitor="leaver")),
        f"{retained}\r",
        retained,
    ]
    lake.put(
        MON,
        "a:b",
        erased,
        *other_lines,
        f" [ {retained} ,{erased},\t{retained} ] ",
        name="mixed 1%.json",
    )
    lake.put(MON, None, erased, f"[{erased},{erased}]", name="all.json.tmp")
    lake.put(TUE, "A", *other_lines, name="clean.json")
    requests_df = make_dataframe(
        spark,
        "erasure_requests",
        [ERASURE_REQUEST, ERASURE_REQUEST, {"tenant_id": "A"}],
    )

    def snapshot_landing_files() -> dict[str, tuple[str, int]]:
        paths = Path(lake.raw.path).rglob("*.json*")
        return {
            path.name: (path.read_bytes().decode(), path.stat().st_mtime_ns)
            for path in paths
        }

    before = snapshot_landing_files()
    with stopped_while_moving(1):
        erase_from_landing_zone(spark, lake.root, requests_df)
    erase_from_landing_zone(spark, lake.root, requests_df)
    after = snapshot_landing_files()
    assert after.keys() == before.keys() and after["clean.json"] == before["clean.json"]
    assert after["mixed 1%.json"][0] == "\n".join(
        [*other_lines, f"[{retained},{retained}]", ""]
    )
    assert after["all.json.tmp"][0] == ""
    erase_from_landing_zone(spark, lake.root, requests_df)
    assert snapshot_landing_files() == after
