"""Reading a real folder of workbooks: listing, decoding and ingest."""

from __future__ import annotations

import datetime as dt
import os

from tests.xlsx import write_workbook
from varejo.jobs.workspace import Workspace
from varejo.sources import workbooks as source

HEADER = ["ID_MARCA", "MARCA", "ID_LINHA", "LINHA", "DATA_VENDA", "QTD_VENDA"]


def make_folder(root: str) -> str:
    folder = os.path.join(root, "bases")
    os.makedirs(folder)
    write_workbook(
        os.path.join(folder, "a.xlsx"),
        [
            ("Vendas", [HEADER, [1, "ALFA", 1, "PERFUMARIA", 43800, 10], [2, "BETA", 2, "CABELOS", "05/12/2019", "2.5"]]),
            ("Resumo", [["TOTAL"], [12]]),
        ],
    )
    write_workbook(
        os.path.join(folder, "B.XLSX"),
        [("Plan1", [["data_venda", " Marca ", "LINHA", "qtd_venda", "ID_LINHA"], ["2019-12-05 10:00:00", "Céu Anil", "SOLAR", "3", 5]])],
        inline=True,
    )
    with open(os.path.join(folder, "~$a.xlsx"), "wb") as f:
        f.write(b"\x0bUsuario")
    with open(os.path.join(folder, "c.xlsx"), "wb") as f:
        f.write(b"not a zip archive")
    with open(os.path.join(folder, "notes.txt"), "wb") as f:
        f.write(b"Leia-me")
    return folder


def test_streaming_folder_ingest_picks_up_new_files_once(spark, tmp_path):
    from tests.conftest import rows_of
    from varejo.streaming import workbooks as streams

    folder = make_folder(str(tmp_path))
    ws = Workspace(spark, "t_folder_stream")
    args = (spark, folder, ws.table("facts"), ws.table("quarantine"), ws.table("rejected"), ws.path("checkpoint"))
    streams.ingest_folder(*args)
    write_workbook(os.path.join(folder, "d.xlsx"), [("Vendas", [HEADER, [3, "GAMA", 1, "X", "2019-12-06 00:00:00", 4]])])
    streams.ingest_folder(*args)
    streams.ingest_folder(*args)
    got = sorted((r.MARCA, r.QTD_VENDA) for r in spark.table(ws.table("facts")).collect())
    assert got == [("ALFA", 10), ("Céu Anil", 3), ("GAMA", 4)]
    assert [r.QTD_VENDA for r in spark.table(ws.table("quarantine")).collect()] == ["2.5"]
    assert sorted(r.name for r in spark.table(ws.table("rejected")).collect()) == ["c.xlsx"]
    assert len(rows_of(spark.table(ws.table("facts")))) == 3


def test_undecodable_workbook_fails_naming_its_path(spark, tmp_path):
    import zipfile

    import pytest

    folder = tmp_path / "bad"
    folder.mkdir()
    # A zip archive that is not a workbook: made up for the test.
    with zipfile.ZipFile(folder / "broken.xlsx", "w") as z:
        z.writestr("hello.txt", "not a workbook")
    with pytest.raises(Exception) as err:
        source.read_cells(spark, str(folder)).collect()
    assert "broken.xlsx" in str(err.value)


def test_rows_without_a_number_follow_each_other(tmp_path):
    import re
    import zipfile

    from tests.xlsx import write_workbook
    from varejo.sources.workbooks import decode_workbook

    write_workbook(f"{tmp_path}/a.xlsx", [("S", [["MARCA"], ["x"], ["y"]])])
    with zipfile.ZipFile(f"{tmp_path}/a.xlsx") as book, zipfile.ZipFile(f"{tmp_path}/b.xlsx", "w") as bare:
        for name in book.namelist():
            bare.writestr(name, re.sub(rb'<row r="\d+">', b"<row>", book.read(name)))
    contents = [(tmp_path / name).read_bytes() for name in ("a.xlsx", "b.xlsx")]
    assert decode_workbook(contents[0]) == decode_workbook(contents[1])


def test_decoded_rows_leave_in_pieces(tmp_path, monkeypatch):
    import pandas as pd

    monkeypatch.setattr(source, "ROWS_AT_ONCE", 4)
    for name in "ab":
        write_workbook(f"{tmp_path}/{name}", [("S", [["MARCA"], *([f"{name}{i}"] for i in range(5))])])
    files = pd.DataFrame({"path": ["a", "b"], "content": [(tmp_path / name).read_bytes() for name in "ab"]})
    pieces = list(source._decode_batches(iter([files])))
    assert [len(piece) for piece in pieces] == [4, 4, 2]
    assert list(pd.concat(pieces)["MARCA"]) == [f"{name}{i}" for name in "ab" for i in range(5)]


def test_dates_counted_from_1904(spark, tmp_path):
    path = str(tmp_path / "mac.xlsx")
    write_workbook(path, [("V", [HEADER, [1, "A", 1, "B", 43800 - 1462, 1], [1, "A", 1, "B", "05/12/2019", 1]])], date1904=True)
    rows = source.read_cells(spark, str(tmp_path)).orderBy("row_num").collect()
    assert [r.DATA_VENDA for r in rows] == ["43800", "05/12/2019"]


def test_stream_loads_every_name_once_after_restarts(spark, tmp_path):
    """Hidden names, names that sort before loaded ones and old modification times, over several runs."""
    from varejo.streaming import workbooks as streams

    folder = make_folder(str(tmp_path))
    ws = Workspace(spark, "t_stream_names")
    args = (spark, folder, ws.table("facts"), ws.table("quarantine"), ws.table("rejected"), ws.path("checkpoint"), 2)
    for names in ([".x y#%20.xlsx", "_vendas.xlsx"], ["0.xlsx", "_1.xlsx", ".2.xlsx"], []):
        for name in names:
            write_workbook(f"{folder}/{name}", [("V", [HEADER, [1, name, 1, "B", 43800, 1]])])
            os.utime(f"{folder}/{name}", (10**9, 10**9))
        streams.ingest_folder(*args)
    found = sorted(r.MARCA for r in spark.table(ws.table("facts")).collect())
    assert found == sorted(["ALFA", "Céu Anil", ".x y#%20.xlsx", "_vendas.xlsx", "0.xlsx", "_1.xlsx", ".2.xlsx"])
    assert spark.table(ws.table("facts")).select("load_batch").distinct().count() > 3


def test_files_share_tasks_by_size(monkeypatch):
    from varejo.sources import landing

    monkeypatch.setattr(landing, "TASK_BYTES", 10)
    tasks = landing._packed([("a", 4), ("b", 6), ("c", 0), ("d", 1), ("e", 50), ("f", 2)])
    assert [t.value for t in tasks] == [["a", "b", "c"], ["d"], ["e"], ["f"]]
