"""Runs over a real folder of made-up sales files."""

import os

import pytest

from strata.ingest import ingested_rows, read_ledger
from strata.sources.landing_dir import list_files, numbered_lines, read_landing_dir, read_pieces
from strata.streaming import folder as folder_stream
from strata.streaming.folder import FolderStore, run_folder_stream

HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency\n"


def sale(product):
    return f"2024-03-01,CZ,Prague,Food,{product},10,25.0,CZK\n"


def outcomes(spark, store):
    return sorted((r.batch_id, r.file_name, r.status, r.row_count) for r in read_ledger(spark, store.drops).collect())


def products(spark, store):
    return sorted(r.product_name for r in ingested_rows(spark, store.drops).collect())


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "_a.csv").write_text(HEADER + sale("bread") + "torn line\n" + sale("milk"))
    (folder / "empty.csv").write_bytes(b"")
    (folder / "broken [1].csv").write_bytes(HEADER.encode() + b"\xff\xfe")
    (folder / "note.txt").write_text("no sales")
    return folder


def test_failed_files_come_again_and_others_only_once(spark, tmp_path, landing):
    store = FolderStore(str(tmp_path / "store"))
    assert run_folder_stream(spark, str(landing), store) == 1
    first = [(1, "_a.csv", "loaded", 2), (1, "broken [1].csv", "failed", 0), (1, "empty.csv", "rejected", 0)]
    assert outcomes(spark, store) == first and products(spark, store) == ["bread", "milk"]
    (landing / "broken [1].csv").write_text(HEADER + sale("ball"))
    (landing / "_a.csv").write_text(HEADER + sale("changed"))  # known by name, so not taken again
    assert run_folder_stream(spark, str(landing), store) == 2
    assert run_folder_stream(spark, str(landing), store) == 3
    assert outcomes(spark, store) == [*first, (2, "broken [1].csv", "loaded", 1)]
    assert products(spark, store) == ["ball", "bread", "milk"]


def test_a_stop_within_a_run_loses_and_repeats_nothing(spark, tmp_path, landing, monkeypatch):
    store, ingest = FolderStore(str(tmp_path / "store")), folder_stream.ingest_batch

    def stopped(*args, **kwargs):
        ingest(*args, **kwargs)  # rows and ledger are written, but the stream doesn't get to know
        raise KeyError("stopped")

    monkeypatch.setattr(folder_stream, "ingest_batch", stopped)
    with pytest.raises(Exception, match="stopped"):
        run_folder_stream(spark, str(landing), store)
    monkeypatch.undo()
    (landing / "new.csv").write_text(HEADER + sale("tea"))
    assert run_folder_stream(spark, str(landing), store) == 2
    assert [o[:2] for o in outcomes(spark, store)] == [(1, "_a.csv"), (1, "broken [1].csv"), (1, "empty.csv"), (2, "broken [1].csv"), (2, "new.csv")]
    assert products(spark, store) == ["bread", "milk", "tea"]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_files_in_several_pieces_have_the_same_lines(spark, tmp_path, ending):
    texts = {"a.csv": ["x" * n for n in (0, 3, 40, 0, 0, 7, 1, 0)], "b.csv": ["é" * 30], "c.csv": [str(i) for i in range(50)]}
    for name, lines in texts.items():
        (tmp_path / name).write_bytes(ending.join([*lines, ""] if name != "c.csv" else lines).encode())
    for size in (1, 5, 7, 16, 1000):
        files, lines = read_landing_dir(spark, str(tmp_path), piece_bytes=size)
        found = {}
        for r in lines.join(files, "drop_id").orderBy("line_no").collect():
            found.setdefault(r.file_name, []).append((r.line_no, r.line))
        assert found == {name: list(enumerate(lines, 1)) for name, lines in texts.items()}


def test_a_file_that_fails_in_one_piece_has_no_lines(spark, tmp_path):
    (tmp_path / "good.csv").write_text("a\nb\n")
    (tmp_path / "bad.csv").write_bytes(b"fine\nfine\n\xff\n")
    files = list_files(spark, str(tmp_path))
    os.truncate(tmp_path / "good.csv", 4)
    assert sorted(r.line for r in numbered_lines(read_pieces(files, 5)).collect()) == ["a", "b"]
    with pytest.raises(OSError, match="bad.csv"):
        read_landing_dir(spark, str(tmp_path))


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(60):
        (tmp_path / f"{i}.csv").write_text(f"{i}\n")
    pieces = read_pieces(list_files(spark, str(tmp_path)))
    assert pieces.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert sorted(int(r.line) for r in numbered_lines(pieces).collect()) == list(range(60))
