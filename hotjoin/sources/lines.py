"""Readers of raw comma-separated export lines.

Two readings are offered:

* the strict typed reading of the join jobs (``parse_lines``): every comma
  splits, numbers must be clean, bad lines are rejected with a reason;
* the untyped CSV reading (``untyped_csv``): ordinary CSV rules
  with double-quote quoting, every field kept as a string.

Both work on a DataFrame with a ``line`` column, so they serve landed text
files (``read_text_lines``) and tables of lines (file_name, line_no, line)
alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from hotjoin.functions import parsing as P
from hotjoin.operators.joins import broadcast_limit, measure
from hotjoin.session import checkpoint_root

LINE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder as a ``line`` column, with an explicit schema."""
    return spark.read.schema(LINE_SCHEMA).text(path).withColumnRenamed("value", "line")


def number_lines(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Exact (file_name, line_no, line) for lines read by the text source.

    ``lines`` has ``line``, ``path`` (the file) and ``block`` (the byte
    offset of the file split the line was read from). Rows of one split are
    read in order, so a line's number is the count of lines in earlier splits
    of its file plus its position within its split. One small aggregate
    gives each split's row count and first row id; a running sum per file
    turns the counts into offsets. That table has one row per split. It is
    checkpointed and measured, then joined back by broadcast if it is small
    enough. Big files stay split over many tasks. With ``root`` the file name is
    the path below that folder.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    tagged = lines.withColumn("__row", F.monotonically_increasing_id())
    splits = tagged.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "__first", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")
    ).checkpoint()
    if measure(offsets).bytes <= broadcast_limit(spark):
        offsets = F.broadcast(offsets)
    numbered = tagged.join(offsets, ["path", "block"], "inner")
    name = F.col("path")
    if root is not None:
        root_name = root.rstrip("/").split("://")[-1].removeprefix("file:")
        name = F.regexp_extract(F.col("path"), f"{_regex_escape(root_name)}/(.*)$", 1)
    return numbered.select(
        name.alias("file_name"),
        (F.col("__before") + F.col("__row") - F.col("__first") + 1).alias("line_no"),
        "line",
    )


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in s)


def read_numbered_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """(file_name, line_no, line) of a text file or folder, split on newlines only."""
    raw = (
        spark.read.schema(LINE_SCHEMA)
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
    )
    return number_lines(
        raw.select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
        ),
        root,
    )


def parse_lines(lines: DataFrame, layout=P.PURCHASE_LINE, line_col: str = "line") -> DataFrame:
    """Every line with its typed fields and a rejection ``reason``.

    Columns other than the line are carried along, so (file_name, line_no)
    stay attached. ``reason`` is null for accepted lines.
    """
    fields = P.split_fields(F.col(line_col))
    values = [P.parsed_value(F.col("__fields"), i, spec).alias(spec.name) for i, spec in enumerate(layout)]
    split = lines.select("*", fields.alias("__fields"))
    typed = split.select(*lines.columns, F.size("__fields").alias("__n"), *values)
    reason = P.reason_from_values(F.col("__n"), layout)
    return typed.select(*lines.columns, *[s.name for s in layout], reason.alias("reason"))


def accepted(parsed: DataFrame, layout=P.PURCHASE_LINE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the accepted lines only."""
    names = list(keep) + [s.name for s in layout]
    return parsed.where(F.col("reason").isNull()).select(*names)


def rejected(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no"), line_col: str = "line") -> DataFrame:
    """The rejected lines with their first reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line_col, "reason")


def scan_typed(lines: DataFrame, layout=P.PURCHASE_LINE, line_col: str = "line") -> DataFrame:
    """Typed rows of the accepted lines, one per line, repeats kept."""
    return accepted(parse_lines(lines, layout, line_col), layout)


def scan_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Typed transactions from a headerless comma-separated text file or folder."""
    return scan_typed(read_text_lines(spark, path), P.PURCHASE_LINE)


def scan_customers(spark: SparkSession, path: str) -> DataFrame:
    """Typed customers from a headerless comma-separated text file or folder."""
    return scan_typed(read_text_lines(spark, path), P.SHOPPER_LINE)


def is_blank(line: Column) -> Column:
    """A line with nothing but characters of code 0-32."""
    return P.strip_control(line) == F.lit("")


def untyped_csv(lines: DataFrame, width: int = 5, line_col: str = "line", names=None) -> DataFrame:
    """Each non-blank line read as one CSV record of ``width`` string columns.

    Double quotes quote (and are removed), nothing is trimmed, an empty field
    is null, missing fields are null and extra fields are dropped. Columns
    are ``_c0``, ``_c1``, ... unless ``names`` are given.
    """
    names = list(names) if names else [f"_c{i}" for i in range(width)]
    schema = ", ".join(f"`{n}` STRING" for n in names)
    record = F.from_csv(F.col(line_col), schema, {"mode": "PERMISSIVE"})
    return lines.where(~is_blank(F.col(line_col))).select(record.alias("r")).select("r.*")


def read_untyped_csv(spark: SparkSession, path: str, names=None) -> DataFrame:
    """A headerless CSV file or folder as string columns ``_c0``, ``_c1``, ...

    Nothing is cast, so '01' stays '01' and a header line is an ordinary
    row. With ``names`` the positional columns are renamed in order.
    """
    df = spark.read.option("header", "false").option("inferSchema", "false").csv(path)
    return df if names is None else rename_positional(df, names)


def rename_positional(df: DataFrame, names) -> DataFrame:
    """Give positional columns new names, in order."""
    names = list(names)
    if len(names) != len(df.columns):
        raise ValueError(f"{len(df.columns)} columns but {len(names)} names")
    return df.toDF(*names)


def nest_by_key(df: DataFrame, key: str, name: str = "payload") -> DataFrame:
    """The key and one struct holding the other columns in their order."""
    others = [c for c in df.columns if c != key]
    return df.select(F.col(key), F.struct(*others).alias(name))
