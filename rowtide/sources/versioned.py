"""Folders of numbered outputs that readers see only once fully written.

Every write goes to a new folder `<root>/<kind>/<version>-<attempt>`; after
it succeeds, a one-row marker under `<root>/_commits/<kind>/` makes it
visible (optionally in a named segment of that kind, so readers can list just
the markers they need). A
write that is retried (same version, e.g. a replayed micro-batch) gets a new
attempt folder, and readers use the newest committed attempt per version, so a
retry replaces its own earlier output and a crash mid-write leaves nothing
visible. Nothing is ever rewritten in place or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("path", T.StringType()),
    ]
)


def _attempt() -> str:
    """A name for this attempt; later attempts sort after earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def _marker_dir(root: str, kind: str, segment: str | None) -> str:
    return f"{root}/_commits/{kind}" + (f"/{segment}" if segment else "")


def commit_marker(
    spark: SparkSession, root: str, kind: str, version: int, attempt: str, path: str, segment: str | None = None
) -> None:
    """Make the finished folder `path` visible as `version` of `kind` under `root`."""
    marker = spark.createDataFrame([(version, attempt, kind, path)], MARKER_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(
        f"{_marker_dir(root, kind, segment)}/{version:015d}-{attempt}"
    )


def write_version(
    spark: SparkSession, root: str, kind: str, version: int, df: DataFrame, segment: str | None = None
) -> str:
    """Write `df` as `version` of `kind` and commit it; returns the data folder."""
    attempt = _attempt()
    path = f"{root}/{kind}/{version:015d}-{attempt}"
    df.write.mode("errorifexists").parquet(path)
    commit_marker(spark, root, kind, version, attempt, path, segment)
    return path


SPLIT = "_output"
ATTEMPT = "_attempt"


def write_split_version(spark: SparkSession, df: DataFrame, targets: dict, version: int, folder: str) -> dict:
    """Write several outputs of one plan in a single job, then commit each.

    `df` carries a `_output` column naming each row's output; rows are written
    once, partitioned by it, under `folder`. `targets` maps an output name to
    (root, kind) or (root, kind, segment): that part is committed as `version`
    of `kind` under `root`. An output with no rows is committed too and reads
    back empty.
    """
    attempt = _attempt()
    base = f"{folder}/{ATTEMPT}={version:015d}-{attempt}"
    df.write.mode("errorifexists").partitionBy(SPLIT).parquet(base)
    paths = {}
    for name, target in targets.items():
        root, kind, segment = (tuple(target) + (None,))[:3]
        path = f"{base}/{SPLIT}={name}"
        commit_marker(spark, root, kind, version, attempt, path, segment)
        paths[name] = path
    return paths


def read_paths(spark: SparkSession, paths: list, schema: T.StructType) -> DataFrame:
    """Read committed folders; parts of a split write are read through their
    parent with a partition filter, so an empty part reads as no rows."""
    plain = [p for p in paths if f"/{SPLIT}=" not in p]
    parts = [p.rsplit(f"/{SPLIT}=", 1) for p in paths if f"/{SPLIT}=" in p]
    frames = []
    if plain:
        frames.append(spark.read.schema(schema).parquet(*plain))
    with_split = T.StructType(
        schema.fields + [T.StructField(ATTEMPT, T.StringType()), T.StructField(SPLIT, T.StringType())]
    )
    # Folders side by side are partitions of one table, so one scan reads them all.
    for root, name in sorted({(parent.rpartition("/")[0], name) for parent, name in parts}):
        folders = [parent for parent, part in parts if (parent.rpartition("/")[0], part) == (root, name)]
        split = spark.read.schema(with_split).option("basePath", root).parquet(*folders)
        frames.append(split.filter(F.col(SPLIT) == name).drop(ATTEMPT, SPLIT))
    if not frames:
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def subfolders(spark: SparkSession, path: str) -> list:
    """Folders directly under a path, in name order; none if the path doesn't exist."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return []
    return sorted(f"{path}/{s.getPath().getName()}" for s in files.listStatus(target) if s.isDirectory())


def _markers(spark: SparkSession, folder: str) -> list:
    try:
        return (
            spark.read.schema(MARKER_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(folder)
            .collect()
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return []
        raise


def committed(spark: SparkSession, root: str, kinds, segment: str | None = None) -> list:
    """Committed markers of `kinds` (in `segment`, if given), the newest attempt per
    (kind, version), ordered by version.

    Only the marker folders of the asked kinds (and segment) are listed; each
    marker is one tiny row, so collecting them is cheap.
    """
    rows = []
    for kind in kinds:
        rows.extend(_markers(spark, _marker_dir(root, kind, segment)))
    chosen = {}
    for r in sorted(rows, key=lambda r: (r["kind"], r["version"], r["attempt"])):
        chosen[r["kind"], r["version"]] = r
    return sorted(chosen.values(), key=lambda r: r["version"])


def read_versions(spark: SparkSession, root: str, kind: str, schema: T.StructType, after: int | None = None) -> DataFrame:
    """All committed versions of `kind` (newer than `after`), as one DataFrame."""
    paths = [m["path"] for m in committed(spark, root, (kind,)) if after is None or m["version"] > after]
    return read_paths(spark, paths, schema)


def read_latest(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    """The newest committed version of `kind`, or an empty table."""
    marks = committed(spark, root, (kind,))
    return read_paths(spark, [m["path"] for m in marks[-1:]], schema)
