"""Tests for landing zones with many files. All visitors and corrupted bytes are synthetic."""

import gzip
import json
from codecs import BOM_UTF8
from contextlib import closing
from pathlib import Path
from uuid import uuid4

import pytest

from eventlake.plans.erasure import erase_from_landing_zone
from eventlake.session import build_session, session_settings, clone_session
from eventlake.sources import files, whole_files
from tests.comparing import sorted_rows
from tests.lakes import MON, LocalLake, SimulatedCrash, make_dataframe, record

GONE, STAYS = (
    json.dumps(record("A", "e1", visitor=visitor)) for visitor in ("leaver", "stayer")
)
FILE_COUNT = 300


def erase(spark, root: str) -> None:
    requests_df = make_dataframe(
        spark, "erasure_requests", [{"tenant_id": "A", "visitor": "leaver"}]
    )
    erase_from_landing_zone(spark, root, requests_df)


def write_files_for_erasure(lake: LocalLake) -> dict[str, bytes]:
    """Write raw files with a record to erase and return their expected contents after erasure."""
    for i in range(FILE_COUNT):
        lake.put(MON, f"a:{i % 3}", str(i), GONE, "", STAYS, name=f"{i} %.json")
    return {f"{i} %.json": f"{i}\n\n{STAYS}\n".encode() for i in range(FILE_COUNT)}


def write_raw_files(lake: LocalLake, contents: dict[str, bytes]) -> None:
    partition_dir = Path(lake.raw.path, f"dt={MON}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (partition_dir / name).write_bytes(content)


def landed(lake: LocalLake) -> dict[str, bytes]:
    return {
        p.name: p.read_bytes() for p in Path(lake.raw.path).rglob("*") if p.is_file()
    }


def test_erasure_replaces_many_files_on_executors_instead_of_driver(
    spark, lake, monkeypatch
):
    expected = write_files_for_erasure(lake) | {
        "emptied.json": b"",
        "clean.json": STAYS.encode(),
    }
    write_raw_files(lake, {"emptied.json": GONE.encode(), "clean.json": STAYS.encode()})
    clean_file = Path(lake.raw.path, f"dt={MON}", "clean.json")
    mtime_before = clean_file.stat().st_mtime_ns
    driver_moves = {}
    original_move = files.move
    monkeypatch.setattr(
        files,
        "move",
        lambda _, moves: driver_moves.update(moves) or original_move(spark, moves),
    )
    erase(spark, lake.root)
    assert landed(lake) == expected and clean_file.stat().st_mtime_ns == mtime_before
    assert not driver_moves


def test_small_files_are_packed_into_one_partition(spark, lake):
    write_files_for_erasure(lake)
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings):
        text_df = lake.raw.text()
        assert text_df.sparkSession is spark and text_df.rdd.getNumPartitions() == 1


def test_cloned_session_inherits_modifiable_settings(spark):
    build_session("tests", {"spark.executor.instances": "3"})
    time_zone_key = "spark.sql.session.timeZone"
    open_cost_key = "spark.sql.files.openCostInBytes"
    cloned_session = clone_session(spark, {open_cost_key: "1k"})
    assert cloned_session.conf.get(time_zone_key) == spark.conf.get(time_zone_key)
    assert (
        cloned_session.conf.get(open_cost_key) == "1k" != spark.conf.get(open_cost_key)
    )


def test_lines_match_spark_text_reader_for_all_file_sizes_and_types(spark, lake):
    contents = {
        "marked.json": BOM_UTF8 + "é\n\ufeffb\n".encode(),
        "only-mark.json": BOM_UTF8,
        "unended.json": b"a\n\nb",
        "blank.json": b"\n\n",
        "empty.json": b"",
        "invalid.json": BOM_UTF8 + b"\xff\xc3\n\xc3\xa9\r\n\x00\n",
        "packed.json.gz": gzip.compress(b"a\nb\n"),
        "large.json": b"".join(b"%0999d\n" % line_no for line_no in range(1, 1201)),
    }
    write_raw_files(lake, contents)
    reference_df = spark.read.text(
        files.literal(lake.raw.path), lineSep="\n", recursiveFileLookup=True
    )
    expected = sorted_rows(
        reference_df.selectExpr("_metadata.file_name", "binary(value)")
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        assert (
            sorted_rows(lake.raw.text().selectExpr("file_name", "binary(line)"))
            == expected
        )
        lines = {
            (row.file_name, row.line_no): row.line for row in lake.raw.lines().collect()
        }
    assert len(lines) == len(expected)
    assert all(
        int(lines["large.json", line_no]) == line_no for line_no in range(1, 1201)
    )
    assert [lines["invalid.json", line_no] for line_no in (1, 2, 3)] == [
        "\ufffd\ufffd",
        "é",
        "\0",
    ]


def test_erasure_preserves_other_bytes_in_small_large_and_checksummed_files(
    spark, lake
):
    malformed_line = b"\xff{broken\r\n"
    erased_line = f"{GONE}\n".encode()
    padding = b"".join(b"%099d\n" % i for i in range(12_000))
    expected = write_files_for_erasure(lake) | {
        "odd.json": malformed_line,
        "long.json": padding + malformed_line,
        "summed.json": malformed_line,
    }
    write_raw_files(
        lake,
        {
            "odd.json": erased_line + malformed_line,
            "long.json": padding + erased_line + malformed_line,
        },
    )
    file_system, checksummed_path = files.hadoop_path(
        spark, f"{lake.raw.path}/dt={MON}/summed.json"
    )
    with closing(file_system.create(checksummed_path)) as stream:
        stream.write(malformed_line + erased_line)
    assert ".summed.json.crc" in landed(lake)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        erase(spark, lake.root)
    assert landed(lake) == expected


def test_erasure_match_in_compressed_file_fails_before_modifying_files(spark, lake):
    write_files_for_erasure(lake)
    write_raw_files(lake, {"packed.json.gz": gzip.compress(GONE.encode())})
    files_before = landed(lake)
    with pytest.raises(ValueError, match="packed.json.gz"):
        erase(spark, lake.root)
    assert landed(lake) == files_before


def test_erasure_rerun_completes_after_retried_moves_and_crash(spark, lake):
    expected = write_files_for_erasure(lake)
    original_move = whole_files._left_after_moving

    def move_subset_twice_then_crash(moves_df, on_disk):
        subset_df = moves_df.filter(moves_df.target.endswith("0 %.json"))
        for _ in range(2):
            original_move(subset_df, on_disk).collect()
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(whole_files, "_left_after_moving", move_subset_twice_then_crash)
        erase(spark, lake.root)
    assert len(landed(lake).items() & expected.items()) == FILE_COUNT // 10
    erase(spark, lake.root)
    assert landed(lake) == expected


def test_erasure_replaces_files_on_hadoop_only_filesystem(spark, tmp_path):
    mount_table = f"store{uuid4().hex}"
    local_lake = LocalLake(spark, str(tmp_path / "lake"))
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./mnt"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    local_lake.put(MON, "a:b", GONE, STAYS, name="mixed.json")
    local_lake.put(MON, None, GONE, name="emptied.json")
    erase(spark, f"viewfs://{mount_table}/mnt/lake")
    files_after = landed(local_lake)
    assert files_after.keys() == {
        "mixed.json",
        ".mixed.json.crc",
        "emptied.json",
        ".emptied.json.crc",
    }
    assert (files_after["mixed.json"], files_after["emptied.json"]) == (
        f"{STAYS}\n".encode(),
        b"",
    )
