"""Every file of a landing folder, as one data source for batch and streaming reads.

Spark's file sources skip names starting with ``_`` or a dot; workbooks may have such names.
This source lists the folder itself and gives rows in the columns of Spark's ``binaryFile``
source, one file per row.  Small files share a task, a large file has one of its own.

As a stream, every trigger picks up the files that no earlier one did and writes their paths
to a numbered list in the ``log`` folder.  The stream's offset is the number of the last list,
so a restarted query reads exactly the lists that it had not finished, whatever times or names
the files have.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from varejo.sources.storage import locate, qualified

# The columns of Spark's binaryFile source.
BINARY_FILE = "path string, modificationTime timestamp, length bigint, content binary"
# Zipped workbooks grow many times over when they are decoded.
TASK_BYTES = 8 << 20


def _listed(root: str, recursive: bool) -> list[tuple[str, int]]:
    """Full path and size of the folder's files, in order of their paths."""
    system, base = locate(root + "/")
    base = base.rstrip("/")
    entries = system.get_file_info(fs.FileSelector(base, recursive=recursive))
    return sorted((root + entry.path[len(base) :], entry.size) for entry in entries if entry.type == fs.FileType.File)


def _packed(files: Sequence[tuple[str, int]]) -> list[InputPartition]:
    """Neighbouring files in tasks of at most ``TASK_BYTES``, or of one larger file."""
    tasks: list[list[str]] = []
    room = 0
    for path, size in files:
        if size > room or not tasks:
            tasks.append([])
            room = TASK_BYTES
        tasks[-1].append(path)
        room -= size
    return [InputPartition(paths) for paths in tasks]


def _contents(partition: InputPartition) -> Iterator[pa.RecordBatch]:
    for path in partition.value:
        system, inside = locate(path)
        with system.open_input_stream(inside) as stream:
            content = stream.read()
        columns = [
            pa.array([path]), pa.array([system.get_file_info(inside).mtime], pa.timestamp("us", "UTC")),
            pa.array([len(content)], pa.int64()), pa.array([content], pa.binary()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["path", "modificationTime", "length", "content"])


class LandingFolder(DataSource):
    """Options: ``path``, ``recursive``; for streams also ``log`` and ``maxFiles`` of a trigger."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return BINARY_FILE

    def reader(self, schema) -> DataSourceReader:
        return _FolderReader(self.options["path"], self.options.get("recursive") == "true")

    def streamReader(self, schema) -> DataSourceStreamReader:
        options = self.options
        return _FolderStream(options["path"], options.get("recursive") == "true", options["log"], int(options["maxFiles"]))


class _FolderReader(DataSourceReader):
    def __init__(self, root: str, recursive: bool):
        self.root, self.recursive = root, recursive

    def partitions(self) -> list[InputPartition]:
        return _packed(_listed(self.root, self.recursive))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _contents(partition)


class _FolderStream(DataSourceStreamReader):
    def __init__(self, root: str, recursive: bool, log: str, most: int):
        self.root, self.recursive, self.log, self.most = root, recursive, log, most
        self.lists: dict[int, list[tuple[str, int]]] = {}

    def _known(self) -> dict[int, list[tuple[str, int]]]:
        """All lists written so far; each is read once."""
        system, folder = locate(self.log)
        system.create_dir(folder)
        for entry in system.get_file_info(fs.FileSelector(folder)):
            number, _, kind = entry.base_name.partition(".")
            if kind == "json" and int(number) not in self.lists:
                with system.open_input_stream(entry.path) as stream:
                    self.lists[int(number)] = [tuple(file) for file in json.loads(stream.read())]
        return self.lists

    def initialOffset(self) -> dict:
        return {"list": 0}

    def latestOffset(self) -> dict:
        lists = self._known()
        seen = {path for files in lists.values() for path, _ in files}
        new = [file for file in _listed(self.root, self.recursive) if file[0] not in seen][: self.most]
        last = max(lists, default=0)
        if new:
            last += 1
            system, folder = locate(self.log)
            with system.open_output_stream(f"{folder}/{last}.part") as stream:
                stream.write(json.dumps(new).encode())
            system.move(f"{folder}/{last}.part", f"{folder}/{last}.json")
        return {"list": last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        lists = self._known()
        return _packed([file for number in range(start["list"] + 1, end["list"] + 1) for file in lists[number]])

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _contents(partition)

    def commit(self, end: dict) -> None:
        """The lists stay: they tell later triggers which files were picked up."""


def _options(spark: SparkSession, folder: str, recursive: bool) -> dict[str, str]:
    spark.dataSource.register(LandingFolder)
    return {"path": qualified(spark, folder), "recursive": str(recursive).lower()}


def read_files(spark: SparkSession, folder: str, recursive: bool = False):
    """The files that are in the folder now."""
    return spark.read.format("landing_folder").options(**_options(spark, folder, recursive)).load()


def stream_files(spark: SparkSession, folder: str, log: str, files_per_batch: int, recursive: bool = False):
    """The folder's files as they land, each once; ``log`` belongs to one streaming query."""
    options = _options(spark, folder, recursive) | {"log": qualified(spark, log), "maxFiles": str(files_per_batch)}
    return spark.readStream.format("landing_folder").options(**options).load()
