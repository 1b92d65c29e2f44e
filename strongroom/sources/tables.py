"""Versioned Parquet tables with an append-only commit log.

Plain Parquet has no atomic replace: an overwrite that fails halfway loses the
old rows. Each write here goes to a fresh folder, and only after the write has
finished is one small record appended to the table's ``commit_log``. Readers
resolve the log to the folders that make up the current table, so a failed or
interrupted write is never seen and the previous contents stay in place.

Three kinds of commit exist:

* ``replace``: the folder becomes the whole table;
* ``append``: the folder's rows are added, with an optional progress mark
  (for example the greatest arrival time loaded), so loads can resume;
* ``partitions``: the folder, partitioned by one column, supersedes exactly
  the listed values of that column and leaves the other values untouched.

The log holds one small JSON file per commit, written directly through the
location's Hadoop file system and read back with Spark, so resolving it is a
small, bounded read. Superseded folders are left for an operator's retention
policy; this module never deletes data.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("part_col", T.StringType()),
    T.StructField("part_values", T.StringType()),
    T.StructField("mark", T.StringType()),
    T.StructField("schema", T.StringType()),
])


@dataclass
class _Source:
    path: str
    part_col: str | None = None
    exclude: set = field(default_factory=set)
    only: list | None = None


class TableStore:
    """Tables named ``layer.table`` kept as versioned folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Files and commits waiting for the end of a `together` block.
        self._held_files: list[tuple[str, str, str]] | None = None
        self._held_commits: dict[str, list[T.Row]] = {}

    @contextmanager
    def together(self) -> Iterator[None]:
        """Commit all writes made inside at the end, or none of them if the block fails.

        Tables are written to their folders at once; only the small commit
        records wait. Inside the block this store reads its own new versions.
        """
        self._held_files = []
        try:
            yield
            files = self._held_files
        finally:
            self._held_files, self._held_commits = None, {}
        for tmp, final, text in files:
            self._write_file(tmp, final, text)

    # -- locations -------------------------------------------------------
    def location(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def _log(self, name: str) -> str:
        return f"{self.location(name)}/commit_log"

    @staticmethod
    def _seq() -> str:
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, name: str, op: str, path: str, schema: T.StructType,
                part_col: str | None = None, part_values: list | None = None,
                mark: str | None = None) -> None:
        """Append one commit record to the table's log.

        The record is one small JSON file, written under a hidden temporary
        name and renamed into place, so readers see it whole or not at all. It
        goes through the Hadoop file system of the table's location (HDFS,
        object stores, local), without a Spark job.
        """
        seq = self._seq()
        record = {"seq": seq, "op": op, "path": path, "part_col": part_col,
                  "part_values": None if part_values is None else json.dumps(part_values),
                  "mark": mark, "schema": schema.json()}
        log = self._log(name)
        if self._held_files is not None:
            self._held_commits.setdefault(name, []).append(T.Row(**record))
        self._write_file(f"{log}/.{seq}.tmp", f"{log}/{seq}.json", json.dumps(record) + "\n")

    def _hadoop_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _write_file(self, tmp: str, final: str, text: str) -> None:
        if self._held_files is not None:
            self._held_files.append((tmp, final, text))
            return
        tmp_path, fs = self._hadoop_path(tmp)
        final_path, _ = self._hadoop_path(final)
        out = fs.create(tmp_path, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not fs.rename(tmp_path, final_path):
            raise OSError(f"could not commit {final}")

    def _commits(self, name: str) -> list:
        held = self._held_commits.get(name, [])
        if not self.path_exists(self._log(name)):
            return list(held)  # no log yet means no committed table yet
        log = self.spark.read.schema(_LOG_SCHEMA).json(self._log(name))
        return sorted(log.collect() + held, key=lambda r: r.seq)

    def _commit_files(self, name: str) -> list[str]:
        """Paths of the table's commit records, oldest first (one listing, no record is read)."""
        if not self.path_exists(self._log(name)):
            return []
        log, fs = self._hadoop_path(self._log(name))
        return sorted(f.getPath().toString() for f in fs.listStatus(log) if not f.getPath().getName().startswith("."))

    def _read_file(self, path: str) -> str:
        hpath, fs = self._hadoop_path(path)
        stream = fs.open(hpath)
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # -- writes ----------------------------------------------------------
    def replace(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Make ``df`` the whole table; the old version stays readable until commit."""
        path = f"{self.location(name)}/v-{self._seq()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._commit(name, "replace", path, df.schema, part_col=partition_by)
        return path

    def append(self, df: DataFrame, name: str, mark: str | None = None,
               partition_by: str | None = None) -> str:
        """Add ``df``'s rows to the table and record a progress ``mark``."""
        path = f"{self.location(name)}/a-{self._seq()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._commit(name, "append", path, df.schema, part_col=partition_by, mark=mark)
        return path

    def replace_partitions(self, df: DataFrame, name: str, column: str, values: list,
                           mark: str | None = None) -> str:
        """Supersede exactly the rows whose ``column`` is in ``values``.

        Values may be written in any way that casts to the column's type.
        """
        path = f"{self.location(name)}/p-{self._seq()}"
        df.write.mode("errorifexists").partitionBy(column).parquet(path)
        self._commit(name, "partitions", path, df.schema, part_col=column,
                     part_values=self._typed(values, df.schema[column].dataType), mark=mark)
        return path

    def _typed(self, values: list, kind: T.DataType) -> list[str]:
        """The values as the column's type writes them."""
        if isinstance(kind, T.StringType):
            return [str(v) for v in values]
        return list(self.spark.range(1).select(*[F.lit(v).cast(kind).cast("string") for v in values]).first())

    def write_folder(self, df: DataFrame, name: str, partition_by: str | None = None) -> str:
        """Write ``df`` to a fresh folder under ``name`` without committing it anywhere."""
        path = f"{self.location(name)}/w-{self._seq()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def commit_folder(self, name: str, path: str, schema: T.StructType) -> None:
        """Make an already written folder the whole table ``name``, read with ``schema``.

        Lets one write serve several tables, for example the two partitions of
        a folder split by a validity flag, with no copy.
        """
        self._commit(name, "replace", path, schema)

    def attach_folder(self, name: str, path: str, schema: T.StructType) -> None:
        """Make a folder that a file stream keeps filling part of table ``name``.

        Attaching it again changes nothing. If the table has been replaced since, the
        stream's new rows would never be read, so that raises an error.
        """
        commits = self._commits(name)
        if all(c.path != path for c in commits):
            self._commit(name, "append", path, schema)
        elif all(s.path != path for s in self._sources(commits)):
            raise ValueError(f"{name} was replaced while a stream fills {path}; give the stream a new folder")

    def path_exists(self, path: str) -> bool:
        """Whether ``path`` exists on its file system (a metadata call, no data read)."""
        hpath, fs = self._hadoop_path(path)
        return bool(fs.exists(hpath))

    # -- small append-only record logs ------------------------------------
    def append_records(self, name: str, rows: list[dict], once: str | None = None) -> None:
        """Append small records (run logs, lineage edges) as one JSON file.

        For bookkeeping rows written a few at a time, this avoids a Spark job
        per append; the file appears whole or not at all. Of several appends
        with the same ``once`` only the first succeeds, the others raise.
        """
        seq = once or self._seq()
        folder = f"{self.location(name)}/records"
        text = "".join(json.dumps(r, default=_json_value) + "\n" for r in rows)
        if once and self.path_exists(f"{folder}/{once}.json"):
            raise FileExistsError(f"{folder}/{once}.json")
        self._write_file(f"{folder}/.{self._seq()}.tmp", f"{folder}/{seq}.json", text)

    def read_records(self, name: str, schema: T.StructType) -> DataFrame:
        """All records appended to ``name``, read with ``schema``."""
        folder = f"{self.location(name)}/records"
        if not self.path_exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]") \
            .json(folder)

    def compact(self, name: str, partition_by: str | None = None) -> str:
        """Rewrite the current rows as one version.

        Many appends or partition replacements (a long-running stream commits
        once per micro-batch) leave many small folders; compacting turns them
        into one replace, so later reads resolve a single folder. Not for tables
        with an attached folder: what its stream writes later would be lost.
        """
        return self.replace(self.read(name), name, partition_by=partition_by)

    # -- reads -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.commit_count(name))

    def commit_count(self, name: str) -> int:
        """Commits made to ``name`` so far (a sequence number for the next one)."""
        return len(self._commit_files(name)) + len(self._held_commits.get(name, []))

    def source_count(self, name: str) -> int:
        """Folders the current version of ``name`` is read from."""
        return len(self._sources(self._commits(name)))

    def last_mark(self, name: str) -> str | None:
        """Progress mark of the latest commit that carried one, or None."""
        for commit in reversed(self._held_commits.get(name, [])):
            if commit.mark is not None:
                return commit.mark
        for path in reversed(self._commit_files(name)):  # nearly always the newest record has it
            mark = json.loads(self._read_file(path))["mark"]
            if mark is not None:
                return mark
        return None

    def _sources(self, commits: list) -> list[_Source]:
        sources: list[_Source] = []
        for c in commits:
            if c.op == "replace":
                sources = [_Source(c.path, c.part_col)]
            elif c.op == "append":
                sources.append(_Source(c.path, c.part_col))
            elif c.op == "partitions":
                values = json.loads(c.part_values)
                for s in sources:
                    if s.only is None:
                        s.exclude |= set(values)
                    else:
                        s.only = [v for v in s.only if v not in values]
                sources.append(_Source(c.path, c.part_col, only=list(values)))
        # folders whose every partition has been superseded contribute nothing
        return [s for s in sources if s.only is None or s.only]

    def read(self, name: str) -> DataFrame:
        """The table's current rows."""
        commits = self._commits(name)
        if not commits:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        schema = T.StructType.fromJson(json.loads(commits[-1].schema))
        parts = []
        for s in self._sources(commits):
            df = self.spark.read.schema(schema).parquet(s.path)
            if s.part_col:
                key = F.col(s.part_col)  # compared by its own type, so that other partitions aren't read
                among = lambda values: key.isin([F.lit(v).cast(schema[s.part_col].dataType) for v in values])
                if s.exclude:
                    df = df.where(~among(sorted(s.exclude)) | key.isNull())
                if s.only is not None:
                    df = df.where(among(s.only))
            parts.append(df.select(*schema.fieldNames()))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def _json_value(v):
    """JSON form of record values: timestamps as ISO text."""
    if hasattr(v, "isoformat"):
        return v.isoformat()
    raise TypeError(f"cannot store {type(v).__name__} in a record")
