"""The log that says which folders make up each version of a warehouse.

Every change writes its rows into new folders and then adds one small file to the
log.  The newest file names the folders of all tables that readers get, so a
change becomes visible for all tables at once or, if it is interrupted, not at all.
Files already logged and folders already written are never changed or removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class VersionLog:
    """Numbered JSON files in one folder of any file system that Spark reaches.

    An entry holds ``version`` (the version that is current from then on),
    ``newest`` (the highest version so far), ``tables`` and ``notes``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self.folder = folder

    def _path(self, name: str = ""):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def _numbers(self) -> list[int]:
        fs = self._path().getFileSystem(self._conf)
        if not fs.exists(self._path()):
            return []
        names = [x.getPath().getName() for x in fs.listStatus(self._path())]
        return sorted(int(x[:-5]) for x in names if x.endswith(".json") and x[:-5].isdigit())

    def _read(self, number: int) -> dict:
        stream = self._path().getFileSystem(self._conf).open(self._path(f"{number:010d}.json"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")) | {"number": number}
        finally:
            stream.close()

    def last(self) -> dict | None:
        """The newest entry, which readers follow, or None."""
        numbers = self._numbers()
        return self._read(numbers[-1]) if numbers else None

    def version(self, version: int) -> dict:
        """The entry that published ``version``."""
        for number in reversed(self._numbers()):
            entry = self._read(number)
            if entry["version"] == version:
                return entry
        raise ValueError(f"{self.folder} has no version {version}")

    def add(self, entry: dict, after: int) -> None:
        """Make ``entry`` the newest, if ``after`` still is; otherwise another writer was faster and this raises an error.

        The file appears under its name by one rename, so no reader sees half of it.
        """
        partial = self._path(f"{uuid.uuid4().hex}.partial")
        stream = partial.getFileSystem(self._conf).create(partial, False)
        try:
            stream.write(json.dumps({k: v for k, v in entry.items() if k != "number"}).encode())
        finally:
            stream.close()
        options = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path().toUri(), self._conf)
        context.rename(partial, self._path(f"{after + 1:010d}.json"), options)


def subfolders(spark: SparkSession, folder: str, depth: int) -> list[str]:
    """Paths, relative to ``folder``, of the partition folders ``depth`` levels below it."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder + "/*=*" * depth)
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return sorted("/".join(x.getPath().toString().split("/")[-depth:]) for x in found)
