"""Archives read as a stream: once each, in any order, over restarts, broken ones included.
All name records are made up for the test."""

import datetime as dt
import json
import zipfile

from marketlens.streaming.archives import import_name_archives
from marketlens.streaming.jobs import read_batches


def _pack(folder, hour, lines):
    folder.mkdir(exist_ok=True)
    with zipfile.ZipFile(folder / f"{hour}.zip", "w") as z:
        z.writestr("records.jsonl", "".join(json.dumps(line) + "\n" for line in lines))


def _report(rows):
    return {r.archive_hour: (r.valid_count, r.rejected_count, bool(r.problem)) for r in rows.collect()}


def test_archives_are_read_once_and_broken_ones_reported(spark, tmp_path):
    landing, out = tmp_path / "landing", str(tmp_path / "out")
    _pack(landing, "2017030409", ["KI,F,1987,Ava,3", "KI,F,19x7,Ava,3", "", "KI,F,1987,two\nlines"])
    first = import_name_archives(spark, str(landing), out)
    assert _report(first) == {dt.datetime(2017, 3, 4, 9): (2, 2, False)}
    _pack(landing, "2017030407", ["KI,M,1990,Bo"])  # an earlier hour arrives later
    _pack(landing, "2017030408", [])
    (landing / "2017030410.zip").write_bytes(b"no archive")
    (landing / "notes.txt").write_text("ignored")
    want = {dt.datetime(2017, 3, 4, 9): (2, 2, False), dt.datetime(2017, 3, 4, 7): (1, 0, False), dt.datetime(2017, 3, 4, 8): (0, 0, False),
            dt.datetime(2017, 3, 4, 10): (0, 0, True)}
    assert _report(import_name_archives(spark, str(landing), out)) == want
    assert _report(import_name_archives(spark, str(landing), out)) == want
    records = read_batches(spark, out, "records", "x int").collect()
    assert sorted(r.name for r in records) == ["Ava", "Bo", "two\nlines"]
    assert sorted(r.record for r in read_batches(spark, out, "quarantine", "x int").collect()) == ["", "KI,F,19x7,Ava,3"]
