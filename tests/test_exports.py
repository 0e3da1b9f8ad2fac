"""Raw CSV and JSON exports: text as written, damaged lines kept, each record once across restarts."""

from __future__ import annotations

import json
import os

import pytest

from salesmart.plans import jobs
from salesmart.plans.warehouse import Warehouse
from salesmart.sources.landing import LANDING_SPECS, read_csv
from salesmart.streaming.exports import read_streamed, stream_exports

SPEC = LANDING_SPECS["sales_regions"]
# Made-up regions with everything that a careless reader would change.
ROWS = [("R1", " padded ", "Öland", None, ""), ("R2", "two\nlines\r\nhere", 'say "hi", all', "\\N", "\\"), ("R3", "a,b", "null", "#x", "é🙂"), (None,) * 4 + ("x",)]
DAMAGED = ["{R9", "{R9,again", "R8,too,short"]


def _csv(rows) -> str:
    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'
    return "".join(",".join(map(field, r)) + "\n" for r in rows)


def _read(table) -> list[tuple]:
    return sorted((tuple(r[c] for c in SPEC.payload) + (r["_corrupt_record"],) for r in table.collect()), key=str)


def _stream(spark, base, file_format, files_per_batch=1):
    query = stream_exports(spark, f"{base}/in-{file_format}", SPEC, file_format, f"{base}/state", f"{base}/bronze", files_per_batch)
    query.awaitTermination()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_records_survive_once(spark, tmp_path, file_format):
    folder = tmp_path / f"in-{file_format}"
    folder.mkdir()
    header = ",".join(SPEC.payload) + "\n"
    damaged = [d for d in DAMAGED if file_format == "csv" or d.startswith("{")]

    def land(name: str, rows, lines) -> None:
        sound = _csv(rows) if file_format == "csv" else "".join(json.dumps(dict(zip(SPEC.payload, r))) + "\n" for r in rows)
        (folder / name).write_text((header if file_format == "csv" else "") + sound + "".join(f"{line}\n" for line in lines), newline="")

    assert read_streamed(spark, f"{tmp_path}/bronze") is None
    land("a", ROWS[:2], damaged[:1])
    land("b", ROWS[1:3], damaged)
    _stream(spark, tmp_path, file_format)
    expected = [r + (None,) for r in ROWS[:3]] + [(None,) * 5 + (d,) for d in damaged]
    assert _read(read_streamed(spark, f"{tmp_path}/bronze")) == sorted(expected, key=str)
    # Started again with an old record in a new file, and once more with nothing new.
    land("c", [ROWS[0], ROWS[3]], damaged[:1])
    for _ in range(2):
        _stream(spark, tmp_path, file_format)
        assert _read(read_streamed(spark, f"{tmp_path}/bronze")) == sorted([*expected, ROWS[3] + (None,)], key=str)
    if file_format == "csv":
        assert len(read_csv(spark, str(folder), SPEC).collect()) == 2 + 2 + 2 + len(damaged) + 2


def test_daily_export_holds_silver_without_storing_it_first(spark, sf0001, tmp_path, monkeypatch):
    wh = Warehouse(spark, sf0001)
    monkeypatch.setattr(jobs, "warehouse_for", lambda *_: wh)
    monkeypatch.setattr(jobs, "work_dir", lambda *_: str(tmp_path))
    days = jobs.export_daily_files(spark, sf0001).collect()
    assert "silver_transactions" not in os.listdir(wh.store.removeprefix("file:"))
    expected = wh.silver_transactions
    assert sum(r["rows"] for r in days) == expected.count() and len(days) == expected.select("transaction_date").distinct().count()
    back = spark.read.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path)).drop("dt")
    assert back.columns == expected.columns
    text = expected.select(*[expected[c].cast("string").alias(c) for c in expected.columns])
    assert back.exceptAll(text).count() == 0 and text.exceptAll(back).count() == 0
