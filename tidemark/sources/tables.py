"""Input tables and layer snapshots.

A layer table is a folder with data folders and a numbered commit file for each snapshot,
which names the data it consists of. Readers take the newest commit, so a job may read a
table and write its successor in the same plan, and a failed write leaves the previous
snapshot readable. A commit never replaces another one: of two writers that read the same
snapshot, one gets ``TableMoved``, and ``update_table`` then applies its change again.

A table can be kept in parts, by a column of part numbers or days. An update then writes
only the parts it touches, and the new snapshot refers to the other ones where they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.operators.merge import merge_upsert
from tidemark.sources import hadoop_fs

COMMITS = "_commits"
PARTS = 16  # of a table kept in parts by a hash of its key
NULL_PART = "__HIVE_DEFAULT_PARTITION__"  # what Spark names the folder of null values


class TableMoved(RuntimeError):
    """Another writer committed a snapshot since the table was read."""


@dataclass
class Snapshot:
    """One committed state of a table.

    ``tag`` records which input produced it. ``parts`` has the folder of each part; a table
    that is not kept in parts has a single one.
    """

    version: int
    schema: str
    parts: dict[str, str]
    tag: str | None = None

    def read(self, spark: SparkSession, parts: Iterable[object] | None = None) -> DataFrame:
        """The rows, or those of some ``parts`` only. Folders of other parts are not opened."""
        wanted = self.parts if parts is None else {part_name(part) for part in parts} & set(self.parts)
        schema = StructType.fromJson(json.loads(self.schema))
        if not wanted:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*sorted(self.parts[part] for part in wanted))


def part_name(part: object) -> str:
    return NULL_PART if part is None else str(part)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _versions(spark: SparkSession, table_path: str) -> list[int]:
    names = hadoop_fs.list_files(spark, f"{table_path.rstrip('/')}/{COMMITS}")
    return sorted(int(name) for name in names if name.isdigit())


def _load(spark: SparkSession, table_path: str, version: int) -> Snapshot:
    return Snapshot(**json.loads(hadoop_fs.read_text(spark, f"{table_path.rstrip('/')}/{COMMITS}/{version:08d}")))


def snapshot(spark: SparkSession, table_path: str) -> Snapshot | None:
    """The newest snapshot, or None when there is none."""
    versions = _versions(spark, table_path)
    return _load(spark, table_path, versions[-1]) if versions else None


def snapshots_back(spark: SparkSession, table_path: str) -> Iterable[Snapshot]:
    """Snapshots from the newest to the oldest, each read when it is asked for."""
    return (_load(spark, table_path, version) for version in reversed(_versions(spark, table_path)))


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame | None:
    newest = snapshot(spark, table_path)
    return newest.read(spark) if newest else None


def _commit(spark: SparkSession, table_path: str, content: Snapshot) -> None:
    folder = f"{table_path.rstrip('/')}/{COMMITS}"
    draft = f"{folder}/_{uuid.uuid4().hex}"
    hadoop_fs.write_text(spark, draft, json.dumps(asdict(content)))
    if not hadoop_fs.rename_new(spark, draft, f"{folder}/{content.version:08d}"):
        raise TableMoved(f"{table_path} already has version {content.version}")


def write_snapshot(df: DataFrame, table_path: str, partition_by: list[str] | None = None,
                   tag: str | None = None, replaces: int | None = None) -> str:
    """Write ``df`` as the next snapshot of a table and return the path of its data.

    With ``replaces``, the version that was read, the write fails if there is a newer one by
    now. Without it, the snapshot follows whatever is the newest when its data are complete.
    """
    spark = df.sparkSession
    path = f"{table_path.rstrip('/')}/data-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    fields = df.schema.fields
    ordered = [f for f in fields if f.name not in (partition_by or [])] + [df.schema[name] for name in partition_by or []]
    while True:
        version = (max(_versions(spark, table_path), default=0) if replaces is None else replaces) + 1
        try:
            _commit(spark, table_path, Snapshot(version, StructType(ordered).json(), {"all": path}, tag))
            return path
        except TableMoved:
            if replaces is not None:
                raise


def update_table(spark: SparkSession, table_path: str, change: Callable[[DataFrame | None], DataFrame],
                 tag: str | None = None) -> DataFrame:
    """Replace a table by ``change(table)`` and return the result.

    If another writer commits in the meantime, the change is applied again to what that
    writer left, so that no update is lost.
    """
    while True:
        base = snapshot(spark, table_path)
        try:
            changed = change(base.read(spark) if base else None)
            path = write_snapshot(changed, table_path, tag=tag, replaces=base.version if base else 0)
            return spark.read.schema(changed.schema).parquet(path)
        except TableMoved:
            continue


def replace_parts(rows: DataFrame, part: str, table_path: str, touched: Iterable[object] | None, base: Snapshot | None,
                  tag: str | None = None) -> Snapshot:
    """Commit ``base`` with the ``touched`` parts replaced by ``rows``; all parts if None.

    ``rows`` has a column ``part`` that names each row's part and is not stored itself. Parts
    left without rows are gone. Fails if there is a newer snapshot than ``base``.
    """
    spark, path = rows.sparkSession, f"{table_path.rstrip('/')}/data-{uuid.uuid4().hex}"
    rows.repartition(part).write.mode("errorifexists").partitionBy(part).parquet(path)
    gone = None if touched is None else {part_name(value) for value in touched}
    kept = {} if base is None or gone is None else {name: folder for name, folder in base.parts.items() if name not in gone}
    written = {name.split("=", 1)[1]: f"{path}/{name}" for name in hadoop_fs.list_dirs(spark, path)}
    committed = Snapshot((base.version if base else 0) + 1, rows.drop(part).schema.json(), kept | written, tag)
    _commit(spark, table_path, committed)
    return committed


def key_part(key: str) -> Column:
    """The part of a row in a table kept in parts by a hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def upsert_parts(rows: DataFrame, key: str, table_path: str, base: Snapshot | None, tag: str | None = None) -> Snapshot:
    """Commit ``base`` with ``rows`` (unique by ``key``) upserted; only parts that have such keys are rewritten."""
    spark, part = rows.sparkSession, key_part(key)
    placed = rows.withColumn("_part", part).persist()
    try:
        touched = [row[0] for row in placed.select("_part").distinct().collect()]
        old = base.read(spark, touched).withColumn("_part", part) if base else None
        return replace_parts(merge_upsert(old, placed, [key]), "_part", table_path, touched, base, tag)
    finally:
        placed.unpersist()


def materialize_table(df: DataFrame, root: str, layer: str, name: str) -> DataFrame:
    """Replace ``<root>/<layer>/<name>`` with ``df`` and read the result back.

    Reruns replace rather than append: the read-back is exactly the new snapshot.
    """
    path = write_snapshot(df, f"{root.rstrip('/')}/{layer}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(path)
