"""A warehouse that keeps its published state: every version of its tables lies behind one atomic switch.

``versions/<number>.json``  which folders make up each table; never changed once it is there
``data/<run>/<table>``      rows, in one folder for each part (such as a season) that a run wrote

A run writes new folders, which nobody reads yet, and then adds the next version. A run
that stops before that changes nothing; one that is repeated starts from the last version.
Folders that a run didn't touch are shared by both versions, so a load rewrites only the
parts it changes. A version also names the columns of each table: a column that older files
lack is read as NULL, so adding one writes no data. Folders of old versions are left for the
operator to remove.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.schemas import TABLE_SCHEMAS
from touchline.session import shared_root
from touchline.sources.publish import hadoop_path, path_exists
from touchline.sources.warehouse import table_path


class PublishedMeanwhile(RuntimeError):
    """Another run published the version that this one was about to add; nothing was changed."""


def part_name(value: Column) -> Column:
    """A folder name for a part's value; NULL, the empty text and every other text have names of their own."""
    plain = value.rlike("^[0-9A-Za-z-]+$")
    return F.coalesce(F.when(plain, value).otherwise(F.concat(F.lit("_"), F.hex(value))), F.lit("_null"))


def _files(spark: SparkSession, folder: str) -> list[str]:
    """Name, size and time of each file and folder in ``folder``, or of the file that it is."""
    path, system = hadoop_path(spark, folder)
    found = system.listStatus(path) if system.exists(path) else []
    return sorted(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in found)


def _columns(rows: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)


class VersionedWarehouse:
    """The last published version below ``root``, and the changes of this run until :meth:`publish`.

    Until there is a version, the tables are those of the folder ``tables_dir``, read
    where they lie. A table that exists nowhere is empty, with its declared columns.
    """

    def __init__(self, spark: SparkSession, root: str, tables_dir: str) -> None:
        self.spark, self.root = spark, root.rstrip("/")
        self.run = f"data/{uuid.uuid4().hex}"
        self.taken: dict[str, list[str]] = {}
        self.number = max(self._numbers(), default=0)
        if self.number:
            self.state = json.loads(spark.read.text(self._file(self.number), wholetext=True).first()[0])
        else:
            tables = {}
            for name, columns in TABLE_SCHEMAS.items():
                path = table_path(tables_dir, name)
                tables[name] = {"columns": columns, "folders": [path] if path_exists(spark, path) else []}
            self.state = {"tables": tables, "exports": {}, "progress": {}}

    @classmethod
    def at(cls, spark: SparkSession, tables_dir: str, job: str, root: str | None = None) -> VersionedWarehouse:
        """The warehouse at ``root``, or at the lasting place that ``job`` has for ``tables_dir`` in the shared folder.

        That place also depends on the files of the tables there, apart from landed ones:
        if somebody replaces them, the job starts from the new tables.
        """
        if root is None:
            files = [f for name in TABLE_SCHEMAS if name != "payloads" for f in _files(spark, table_path(tables_dir, name))]
            place = hashlib.sha256("\n".join([tables_dir, *files]).encode()).hexdigest()[:16]
            root = f"{shared_root(spark)}/touchline/{job}/{place}"
        return cls(spark, root, tables_dir)

    def _numbers(self) -> list[int]:
        names = (file.split()[0] for file in _files(self.spark, f"{self.root}/versions"))
        found = (re.fullmatch(r"(\d+)\.json", name) for name in names)
        return [int(match[1]) for match in found if match]

    def _file(self, number: int) -> str:
        return f"{self.root}/versions/{number:012d}.json"

    def _path(self, folder: str) -> str:
        return f"{self.root}/{folder}" if folder.startswith("data/") else folder

    def folders(self, table: str) -> list[str]:
        return self.state["tables"].get(table, {"folders": []})["folders"]

    def read(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """The rows of a table as this run sees them, or only those in some of its folders."""
        columns = self.state["tables"][table]["columns"]
        chosen = self.folders(table) if folders is None else folders
        if not chosen:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*map(self._path, chosen))

    def parts(self, table: str, names: set[str]) -> list[str]:
        """The folders that may hold rows of these parts: theirs, and those not yet split into parts."""
        return [f for f in self.folders(table) if "/part=" not in f or f.rsplit("=", 1)[1] in names]

    def holding(self, table: str, keys: DataFrame, key: str) -> list[str]:
        """The folders with a row whose ``key`` is in ``keys``; it reads no other column."""
        split = [f for f in self.folders(table) if "/part=" in f]
        if split:
            # Folders are named data/<run>/<table>/part=<name>: their number is that of parts, not of rows.
            folder = F.regexp_extract("_metadata.file_path", r"(data/[^/]+/[^/]+/[^/]+)/[^/]+$", 1).alias("folder")
            wanted = keys.select(F.col(key).alias("wanted")).distinct()
            met = self.read(table, split).select(key, folder).join(wanted, F.col(key).eqNullSafe(F.col("wanted")), "left_semi")
            found = {row[0] for row in met.select("folder").distinct().collect()}
            split = [f for f in split if f in found]
        return split + [f for f in self.folders(table) if "/part=" not in f]

    def stored_columns(self, table: str) -> set[str]:
        """The columns that a table's files hold, whatever the version says."""
        paths = list(map(self._path, self.folders(table)))
        return set(self.spark.read.option("mergeSchema", True).parquet(*paths).columns) if paths else set()

    def conform(self, table: str, columns: str) -> None:
        """Read a table with these columns from the next version on; files without one of them give NULLs."""
        self.state["tables"].setdefault(table, {"folders": []})["columns"] = columns

    def take(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """The rows of a table, or of some of its folders, which the next :meth:`put` replaces."""
        return self.read(table, self.retire(table, folders))

    def retire(self, table: str, folders: list[str] | None = None) -> list[str]:
        """Let the next :meth:`put` replace a table, or some of its folders, unread."""
        self.taken[table] = self.folders(table) if folders is None else folders
        return self.taken[table]

    def put(self, table: str, rows: DataFrame, part: Column | None = None) -> None:
        """Write ``rows`` in place of those taken or retired, in a folder for each value of ``part``."""
        folder = f"{self.run}/{uuid.uuid4().hex[:8]}-{table}"
        held = self.state["tables"].setdefault(table, {"columns": _columns(rows), "folders": []})
        named = StructType.fromDDL(held["columns"]).names
        if part is None:
            rows.select(*named).write.parquet(self._path(folder))
            new = [folder]
        else:
            # Rebalancing splits a part that holds most rows and joins small ones.
            split = rows.select(*named, part_name(part).alias("part")).hint("rebalance", "part")
            split.write.partitionBy("part").parquet(self._path(folder))
            names = (file.split()[0] for file in _files(self.spark, self._path(folder)))
            new = [f"{folder}/{name}" for name in names if name.startswith("part=")]
        gone = self.taken.pop(table, [])
        held["folders"] = [f for f in held["folders"] if f not in gone] + new

    def export_folder(self, name: str) -> str:
        """A new folder for files that other programs read; the version will name it as their place."""
        self.state["exports"][name] = f"{self.run}/{name}"
        return self._path(self.state["exports"][name])

    def exported(self, name: str) -> str:
        return self._path(self.state["exports"][name])

    def stage(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` written once for all that read them in this run; no version names them."""
        path = self._path(f"{self.run}/stage/{uuid.uuid4().hex[:8]}-{name}")
        rows.write.parquet(path)
        return self.spark.read.parquet(path)

    def publish(self) -> int:
        """Add the next version, which the next run starts from; returns its number."""
        jvm, gateway = self.spark.sparkContext._jvm, self.spark.sparkContext._gateway
        draft, system = hadoop_path(self.spark, f"{self.root}/versions/{uuid.uuid4().hex}.draft")
        target, _ = hadoop_path(self.spark, self._file(self.number + 1))
        stream = system.create(draft)
        stream.write(bytearray(json.dumps(self.state, indent=1), "utf-8"))
        stream.close()
        if self.number + 1 in self._numbers():
            raise PublishedMeanwhile(f"{self.root} already has version {self.number + 1}; run again to build on it")
        # Without options, a rename fails where the target exists.
        fs = jvm.org.apache.hadoop.fs
        files = fs.FileContext.getFileContext(draft.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(draft, target, gateway.new_array(fs.Options.Rename, 0))
        self.number += 1
        self.run = f"data/{uuid.uuid4().hex}"
        return self.number
