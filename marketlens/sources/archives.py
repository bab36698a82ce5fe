"""A stream source for records that arrive packed in ZIP archives.

Each file of an archive holds one JSON text to a line, so a record may contain line breaks.
Archives may arrive in any order and under any name; each is read once.  The source notes
new archives in numbered files below ``log``, and a stream's checkpoint holds the number up to which it has
read, so after a stop it goes on where it was.
"""

from __future__ import annotations

import json
import zipfile
from collections.abc import Iterator

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

RECORDS = "archive string, place bigint, record string, problem string"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("/") else (fs.LocalFileSystem(), path)


class Archive(InputPartition):
    def __init__(self, name: str) -> None:
        self.name = name


class ArchiveReader(DataSourceStreamReader):
    """Offsets count the files of the log; each names the archives that were new then."""

    def __init__(self, folder: str, log: str) -> None:
        self.folder, self.log = folder, log

    def _names(self, folder: str, ending: str) -> list[str]:
        system, path = file_system(folder)
        found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(f.base_name for f in found if f.is_file and f.base_name.endswith(ending))

    def _noted(self, entry: int) -> list[str]:
        system, path = file_system(self.log)
        with system.open_input_stream(f"{path}/{entry:08d}.json") as f:
            return json.loads(f.read())

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        entries = len(self._names(self.log, ".json"))
        if not hasattr(self, "_known"):
            self._known, self._read = set(), 0
        for n in range(self._read + 1, entries + 1):
            self._known.update(self._noted(n))
        new = [n for n in self._names(self.folder, ".zip") if n not in self._known]
        if new:
            entries += 1
            system, path = file_system(self.log)
            system.create_dir(path, recursive=True)
            with system.open_output_stream(f"{path}/{entries:08d}.part") as f:
                f.write(json.dumps(new).encode())
            system.move(f"{path}/{entries:08d}.part", f"{path}/{entries:08d}.json")
            self._known.update(new)
        self._read = entries
        return {"entry": entries}

    def partitions(self, start: dict, end: dict) -> list[Archive]:
        return [Archive(name) for n in range(start["entry"] + 1, end["entry"] + 1) for name in self._noted(n)]

    def read(self, partition: Archive) -> Iterator[tuple]:
        """The archive's records, one at a time, or one row without a record if it has none.  What cannot be read is reported in a row with
        the ``problem``, and the records before it stay."""
        place = 0
        try:
            system, path = file_system(self.folder)
            with system.open_input_file(f"{path}/{partition.name}") as file, zipfile.ZipFile(file) as packed:
                for member in packed.namelist():
                    with packed.open(member) as lines:
                        for line in lines:
                            yield partition.name, place, str(json.loads(line)), None
                            place += 1
            if not place:
                yield partition.name, 0, None, None
        except (zipfile.BadZipFile, OSError, ValueError, EOFError, NotImplementedError, RuntimeError) as e:
            yield partition.name, place, None, f"{type(e).__name__}: {e}"


class ArchiveSource(DataSource):
    """``format("record_archives")`` with the options ``path`` and ``log``."""

    @classmethod
    def name(cls) -> str:
        return "record_archives"

    def schema(self) -> str:
        return RECORDS

    def streamReader(self, schema: object) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options["log"])


def archived_records(spark: SparkSession, folder: str, log: str) -> DataFrame:
    """Records of the ZIP archives that land in ``folder``, a shared one, as a stream
    ``(archive, place, record, problem)``.  ``log`` belongs to one stream, like its checkpoint."""
    spark.dataSource.register(ArchiveSource)
    return spark.readStream.format("record_archives").option("log", log).load(folder)
