"""Writers: replacing an earlier result safely, and text output.

``replace_output`` never leaves a target half-written: the new result is
written completely to a hidden sibling folder first, and only then swapped in
with file-system renames. Before anything is touched it resolves the inputs
of the DataFrame and refuses a target that is a plain file or holds one of
those inputs, since overwriting such a folder would destroy data the job is
still reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class UnsafeTarget(ValueError):
    """Raised when writing to a target would destroy a file or an input."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return jvm, fs, fs.makeQualified(p)


def _split_uri(uri) -> tuple[str, str, str]:
    """Scheme, authority and decoded path of a Java URI."""
    return uri.getScheme() or "file", uri.getAuthority() or "", uri.getPath().rstrip("/") or "/"


def _holds(outer: tuple[str, str, str], inner: tuple[str, str, str]) -> bool:
    return outer[:2] == inner[:2] and (inner[2] == outer[2] or inner[2].startswith(outer[2].rstrip("/") + "/"))


def check_apart(spark: SparkSession, one: str, other: str) -> None:
    """Refuse two targets of which one holds the other."""
    a, b = (_split_uri(_fs(spark, p)[2].toUri()) for p in (one, other))
    if _holds(a, b) or _holds(b, a):
        raise UnsafeTarget(f"{one} and {other} are targets of one job, and one holds the other")


def check_target(df: DataFrame, path: str) -> None:
    """Refuse a target that is a plain file or that holds an input of ``df``."""
    spark = df.sparkSession
    jvm, fs, target = _fs(spark, path)
    if fs.exists(target) and fs.isFile(target):
        raise UnsafeTarget(f"{path} is a file, not a folder")
    place = _split_uri(target.toUri())
    # Input files come back fully qualified; compare scheme, authority and path
    # so that "file:/a" and "file:///a" are the same place. They are encoded, as
    # in "my%20data", so the decoded paths count.
    for f in df.inputFiles():
        if _holds(place, _split_uri(jvm.java.net.URI(f))):
            raise UnsafeTarget(f"{path} holds {f}, an input of the result being written")


def replace_output(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` to the folder ``path`` in place of whatever result is there.

    Inputs are resolved and the target checked before any write. The new
    data goes to a hidden sibling folder; if that write fails the earlier
    result is untouched. The earlier folder is then renamed aside to a
    hidden sibling (``.NAME.replaced-<tag>``, never deleted by this
    function, so an earlier result is not lost by mistake) and the new one
    renamed into place. Readers of ``path`` see only the new result.
    """
    check_target(df, path)
    spark = df.sparkSession
    jvm, fs, target = _fs(spark, path)
    parent = target.getParent()
    tag = uuid.uuid4().hex[:12]
    staging = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.staging-{tag}")
    writer = df.write.format(fmt).mode("errorifexists")
    if options:
        writer = writer.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging.toString())
    if fs.exists(target):
        aside = jvm.org.apache.hadoop.fs.Path(parent, f".{target.getName()}.replaced-{tag}")
        if not fs.rename(target, aside):
            raise OSError(f"could not move the earlier result at {path} aside")
        if not fs.rename(staging, target):
            fs.rename(aside, target)
            raise OSError(f"could not move the new result into {path}")
    else:
        fs.mkdirs(parent)
        if not fs.rename(staging, target):
            raise OSError(f"could not move the new result into {path}")
    return target.toString()


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Store ``df`` as ``table``, divided into ``buckets`` by ``key``, in place of an earlier table.

    The catalog records the buckets, so joins and aggregates on the key read the
    table without a shuffle. The ``rebalance`` hint brings the rows of a bucket
    into few files, and lets Spark split a key that is too large for one task.
    """
    df.hint("rebalance", key).write.bucketBy(buckets, key).sortBy(key).mode("overwrite").saveAsTable(table)


def write_cells(df: DataFrame, table: str, cell: str, order: list[str]) -> None:
    """Store ``df`` as ``table`` with one file per value of ``cell``, in place of an earlier table."""
    rows = df.repartition(cell).sortWithinPartitions(cell, *order)
    rows.write.partitionBy(cell).mode("overwrite").saveAsTable(table)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job created itself in this run."""
    _, fs, target = _fs(spark, path)
    if fs.exists(target):
        fs.delete(target, True)


def write_text(lines: DataFrame, path: str) -> str:
    """Write a one-column string DataFrame as a text folder, replacing ``path``."""
    if len(lines.columns) != 1:
        raise ValueError("text output needs exactly one string column")
    return replace_output(lines, path, fmt="text")


def write_join_text(joined: DataFrame, path: str, key: str, left_cols: list[str], right_cols: list[str]) -> str:
    """Write joined rows as ``(key,((left...),(right...)))`` lines, replacing ``path``."""
    from hotjoin.functions.formatting import join_line

    return write_text(joined.select(join_line(joined, key, left_cols, right_cols).alias("value")), path)


def write_csv_text(df: DataFrame, path: str) -> str:
    """Write rows as headerless, unquoted comma-separated lines, replacing ``path``.

    Values are written as they are; a comma inside a text value is not
    escaped, which is the export format the readers expect.
    """
    from pyspark.sql import functions as F

    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    return write_text(df.select(line.alias("value")), path)
