"""Jobs over raw export lines: strict scans, quarantine, whole join jobs, loads.

The whole join jobs read both exports, parse them strictly, quarantine the
rejected lines, join purchases to shoppers on cust_id and write each pair as a
nested-tuple text line. They differ only in how hot keys are treated:

* ``run_feed_join(..., hot_keys=None)``: the plain shuffle join;
* ``run_feed_join(..., hot_keys=[...])``: the hybrid join on a given list;
* ``run_feed_join(..., hot_keys="auto")``: the hybrid join on the busiest keys.

All three write the same bag of lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hotjoin.functions import formatting as FMT
from hotjoin.functions import parsing as P
from hotjoin.operators import joins as J
from hotjoin.operators import keys as K
from hotjoin.plans.key_queries import run_sql
from hotjoin.session import work_dir
from hotjoin.sources import lines as L
from hotjoin.sources import loads, sinks, tables

KEY = "cust_id"
PURCHASE_TEXT = [s.name for s in P.PURCHASE_LINE if s.name != KEY]
SHOPPER_TEXT = [s.name for s in P.SHOPPER_LINE if s.name != KEY]

# DuckDB restatement of the strict line rules, for checking the Spark readers:
# split on commas after dropping trailing empty fields, strip codes 0-32 at
# both ends of number fields, then require signed ASCII digits.
def _duck_strip(f: str) -> str:
    return f"regexp_replace(regexp_replace({f}, '^[\\x00-\\x20]+', ''), '[\\x00-\\x20]+$', '')"


def _duck_int(i: int, sql_type: str) -> str:
    s = _duck_strip(f"fields[{i + 1}]")
    return f"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {sql_type}) END"


def _duck_float(i: int) -> str:
    s = _duck_strip(f"fields[{i + 1}]")
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({s} AS FLOAT) END"
    )


def _duck_parsed(table: str, layout) -> str:
    cols = []
    for i, spec in enumerate(layout):
        if spec.kind == "text":
            cols.append(f"fields[{i + 1}] AS {spec.name}")
        elif spec.kind == "float":
            cols.append(f"{_duck_float(i)} AS {spec.name}")
        else:
            cols.append(f"{_duck_int(i, spec.kind.upper())} AS {spec.name}")
    checks = " AND ".join(
        f"{spec.name} IS NOT NULL" for spec in layout if spec.kind != "text"
    )
    return f"""
SELECT * FROM (
  SELECT file_name, line_no, line, len(fields) AS n_fields, {", ".join(cols)}
  FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM {table}) a
) b WHERE n_fields >= {len(layout)} AND {checks}
"""


def _duck_rejects(table: str, layout) -> str:
    cols, reasons = [], [f"WHEN len(fields) < {len(layout)} THEN 'too_few_fields'"]
    for i, spec in enumerate(layout):
        if spec.kind == "text":
            continue
        value = _duck_float(i) if spec.kind == "float" else _duck_int(i, spec.kind.upper())
        reasons.append(f"WHEN ({value}) IS NULL THEN 'bad_{spec.name}'")
    return f"""
SELECT file_name, line_no, line, reason FROM (
  SELECT file_name, line_no, line, CASE {" ".join(reasons)} END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, ',+$', ''), ',') AS fields FROM {table}) a
) b WHERE reason IS NOT NULL
"""


PARSED_PURCHASE_LINES_SQL = _duck_parsed("purchase_feed", P.PURCHASE_LINE)
REJECT_BAD_LINES_SQL = _duck_rejects("purchase_feed", P.PURCHASE_LINE)
PARSED_SHOPPER_LINES_SQL = _duck_parsed("shopper_feed", P.SHOPPER_LINE)

SCAN_PURCHASE_LINES_SQL = (
    f"SELECT cust_id, trans_id, num_items, description, total FROM ({PARSED_PURCHASE_LINES_SQL}) p"
)
SCAN_SHOPPER_LINES_SQL = (
    f"SELECT cust_id, name, age, gender, country_code, salary FROM ({PARSED_SHOPPER_LINES_SQL}) s"
)


def parsed_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_lines(tables.purchase_feed(spark, folder), P.PURCHASE_LINE)


def parsed_shopper_lines(spark: SparkSession, folder: str) -> DataFrame:
    return L.parse_lines(tables.shopper_feed(spark, folder), P.SHOPPER_LINE)


def scan_purchase_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed purchases from the raw purchase export lines, strict rules."""
    return L.accepted(parsed_purchase_lines(spark, folder), P.PURCHASE_LINE)


def scan_shopper_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed shoppers from the raw shopper export lines, strict rules."""
    return L.accepted(parsed_shopper_lines(spark, folder), P.SHOPPER_LINE)


def _duck_csv_field(i: int) -> str:
    f = f"f[{i}]"
    return (
        f"CASE WHEN {f} IS NULL OR {f} = '' OR {f} = '\"\"' THEN NULL "
        f"WHEN starts_with({f}, '\"') AND length({f}) > 1 AND ends_with({f}, '\"') THEN {f}[2:-2] "
        f"WHEN starts_with({f}, '\"') THEN {f}[2:] ELSE {f} END"
    )


def _duck_untyped(names) -> str:
    """DuckDB restatement of the untyped CSV reading of the purchase export.

    Each field follows a comma (one is put in front of the line): a quoted
    field runs to its closing quote, or to the end of the line when the
    quote is never closed; quotes are removed, empty fields are null, and
    lines of only codes 0-32 are skipped.
    """
    blank = " || ".join(f"chr({i})" for i in range(33))
    cols = ", ".join(f"{_duck_csv_field(i + 1)} AS {n}" for i, n in enumerate(names))
    return f"""
WITH r AS (
  SELECT regexp_extract_all(',' || line, ',("[^"]*"|"[^"]*$|[^,]*)', 1) AS f
  FROM purchase_feed WHERE trim(line, {blank}) <> '')
SELECT {cols} FROM r
"""


SCAN_UNTYPED_CSV_SQL = _duck_untyped([f"_c{i}" for i in range(5)])
RENAME_POSITIONAL_SQL = _duck_untyped(tables.TRANSACTION_FIELDS)


def scan_untyped_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase export as headerless CSV: five positional string columns."""
    return L.untyped_csv(tables.purchase_feed(spark, folder), width=5)


def rename_positional(spark: SparkSession, folder: str) -> DataFrame:
    """The untyped purchase export with the generator's field names."""
    return L.rename_positional(scan_untyped_csv(spark, folder), tables.TRANSACTION_FIELDS)


def reject_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected purchase export line with its first reason.

    The rejected lines are written to a quarantine folder, and the query
    returns what was written.
    """
    bad = L.rejected(parsed_purchase_lines(spark, folder))
    path = work_dir(spark, "quarantine")
    sinks.replace_output(bad, path)
    return spark.read.schema(bad.schema).parquet(path)


FEED_ERROR_SUMMARY_SQL = f"""
SELECT f.file_name, count(*) AS lines, count(g.line_no) AS accepted,
       count(*) - count(g.line_no) AS rejected
FROM purchase_feed f
LEFT JOIN ({PARSED_PURCHASE_LINES_SQL}) g USING (file_name, line_no)
GROUP BY f.file_name
"""


def error_summary(parsed: DataFrame) -> DataFrame:
    """Lines, accepted lines and rejected lines per landed file."""
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
    )


def feed_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed purchase file: lines, accepted and rejected under the strict rules."""
    return error_summary(parsed_purchase_lines(spark, folder))


def _duck_float_text(c: str) -> str:
    """Shortest positional text of a FLOAT: the fewest decimals that read back equal."""
    tries = [f"CASE WHEN CAST(printf('%.0f', {c}) AS FLOAT) = {c} THEN printf('%.0f', {c}) || '.0' END"]
    tries += [
        f"CASE WHEN CAST(printf('%.{d}f', {c}) AS FLOAT) = {c} THEN printf('%.{d}f', {c}) END"
        for d in range(1, 13)
    ]
    return f"coalesce({', '.join(tries)}, 'null')"


def _duck_text(c: str) -> str:
    if c == "salary":
        return _duck_float_text(c)
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


def _tuple_line_sql(source: str) -> str:
    left = ", ',', ".join(_duck_text(c) for c in PURCHASE_TEXT)
    right = ", ',', ".join(_duck_text(c) for c in SHOPPER_TEXT)
    return (
        f"SELECT concat('(', cust_id, ',((', {left}, '),(', {right}, ')))') AS value FROM ({source}) j"
    )


WRITE_JOIN_TEXT_SQL = _tuple_line_sql(
    "SELECT * FROM purchases JOIN shoppers USING (cust_id)"
)

PLAIN_FEED_JOIN_SQL = _tuple_line_sql(
    f"SELECT * FROM ({SCAN_PURCHASE_LINES_SQL}) p JOIN ({SCAN_SHOPPER_LINES_SQL}) s USING (cust_id)"
)
HYBRID_FEED_JOIN_SQL = PLAIN_FEED_JOIN_SQL
AUTO_HYBRID_FEED_JOIN_SQL = PLAIN_FEED_JOIN_SQL


def tuple_lines(joined: DataFrame) -> DataFrame:
    """One ``value`` line per joined row in the nested-tuple format."""
    return joined.select(FMT.join_line(joined, KEY, PURCHASE_TEXT, SHOPPER_TEXT).alias("value"))


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """A written text folder as a ``value`` column, split on newlines only."""
    return spark.read.schema(L.LINE_SCHEMA).option("lineSep", "\n").text(path)


def write_join_text(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases joined to shoppers, written as tuple text lines, read back.

    The join is the hybrid join on the busiest purchase keys.
    """
    p = tables.purchases(spark, folder).select(tables.TRANSACTION_FIELDS)
    s = tables.shoppers(spark, folder).select(tables.CUSTOMER_FIELDS)
    joined = J.auto_skew_join(p, s, KEY, k=3)
    path = work_dir(spark, "join-text")
    sinks.write_text(tuple_lines(joined), path)
    return read_lines_back(spark, path)


@dataclass(frozen=True)
class FeedJoinResult:
    output: str
    rejects: str
    hot_keys: tuple | DataFrame


def run_feed_join(
    purchase_lines: DataFrame,
    shopper_lines: DataFrame,
    output: str,
    rejects: str,
    hot_keys=None,
    k: int = 3,
    num_partitions: int | None = None,
    as_text: bool = True,
) -> FeedJoinResult:
    """The whole export join job.

    ``purchase_lines`` and ``shopper_lines`` carry file_name, line_no and
    line. Both targets are checked against the inputs before anything is
    written. Each export is parsed once into a staged Parquet table under the
    checkpoint folder; the hot-key search, the size check, the quarantine and
    the join then read those typed columns instead of parsing the text again.
    Rejected lines of both exports go to ``rejects`` with their file, line
    number and reason; the joined rows replace whatever is at ``output``, as
    tuple lines or, without ``as_text``, as a typed Parquet table.
    ``num_partitions`` sets how many partitions the shuffled join has and how
    many files are written at most.
    """
    spark = purchase_lines.sparkSession
    sinks.check_apart(spark, output, rejects)
    for target in (output, rejects):
        sinks.check_target(purchase_lines, target)
        sinks.check_target(shopper_lines, target)
    staging = work_dir(spark, "feed-join-staging")
    p_path, s_path = f"{staging}/purchases", f"{staging}/shoppers"
    p_parsed = L.parse_lines(purchase_lines, P.PURCHASE_LINE)
    s_parsed = L.parse_lines(shopper_lines, P.SHOPPER_LINE)
    p_parsed.write.parquet(p_path)
    s_parsed.write.parquet(s_path)
    p_parsed = spark.read.schema(p_parsed.schema).parquet(p_path)
    s_parsed = spark.read.schema(s_parsed.schema).parquet(s_path)
    p = L.accepted(p_parsed, P.PURCHASE_LINE)
    s = L.accepted(s_parsed, P.SHOPPER_LINE)
    bad = L.rejected(p_parsed).withColumn("export", F.lit("purchases")).unionByName(
        L.rejected(s_parsed).withColumn("export", F.lit("shoppers"))
    )
    if hot_keys == "auto":
        hot = K.hot_key_candidates(p, KEY, k)
    elif hot_keys is None:
        hot = []
    else:
        hot = K.clean_key_list(hot_keys)
    joined = J.skew_join(p, s, KEY, hot, num_partitions)
    sinks.replace_output(bad, rejects)
    if num_partitions:
        joined = joined.coalesce(num_partitions)
    if as_text:
        sinks.write_text(tuple_lines(joined), output)
    else:
        sinks.replace_output(joined, output)
    sinks.remove_own_folder(spark, staging)
    return FeedJoinResult(output, rejects, tuple(hot) if isinstance(hot, list) else hot)


def _feed_join_query(spark: SparkSession, folder: str, hot_keys) -> DataFrame:
    out = work_dir(spark, "feed-join")
    rej = work_dir(spark, "feed-join-rejects")
    run_feed_join(
        tables.purchase_feed(spark, folder), tables.shopper_feed(spark, folder), out, rej, hot_keys
    )
    return read_lines_back(spark, out)


def plain_feed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Whole plain job: strict parse of both exports, shuffle join, tuple text."""
    return _feed_join_query(spark, folder, None)


JOIN_TEXT_TO_PARQUET_SQL = (
    f"SELECT * FROM ({SCAN_PURCHASE_LINES_SQL}) p JOIN ({SCAN_SHOPPER_LINES_SQL}) s USING (cust_id)"
)


def join_text_to_parquet(spark: SparkSession, folder: str, num_partitions: int | None = None) -> DataFrame:
    """Whole join job on the busiest keys that writes a typed Parquet table for SQL."""
    out = work_dir(spark, "feed-join-table")
    purchases, shoppers = tables.purchase_feed(spark, folder), tables.shopper_feed(spark, folder)
    rejects = work_dir(spark, "feed-join-rejects")
    run_feed_join(purchases, shoppers, out, rejects, "auto", num_partitions=num_partitions, as_text=False)
    fields = tables.TRANSACTION_SCHEMA.fields + tables.CUSTOMER_SCHEMA.fields[1:]
    return spark.read.schema(T.StructType(fields)).parquet(out)


def hybrid_feed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hybrid job on the hot keys hinted for the purchase export."""
    hot = K.hinted_keys(tables.skew_hints(spark, folder), "purchase_feed")
    return _feed_join_query(spark, folder, hot)


def auto_hybrid_feed_join(spark: SparkSession, folder: str) -> DataFrame:
    """Whole hybrid job on the three busiest parsed purchase keys."""
    return _feed_join_query(spark, folder, "auto")


# The three busiest keys of the named view, in Spark SQL.
HOT_KEY_REPORT_QUERY = """
SELECT cust_ID, COUNT(cust_ID) AS count
FROM transactions
GROUP BY cust_ID
ORDER BY count DESC, cust_ID ASC NULLS LAST
LIMIT 3
"""

HOT_KEY_REPORT_SQL = """
WITH r AS (
  SELECT CASE WHEN trim(line, chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7)
                   || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15)
                   || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23)
                   || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31)
                   || chr(32)) = '' THEN NULL
              WHEN starts_with(line, '"') THEN regexp_extract(line, '^"([^"]*)"', 1)
              ELSE nullif(split_part(line, ',', 1), '') END AS cust_ID,
         trim(line, chr(0) || chr(1) || chr(2) || chr(3) || chr(4) || chr(5) || chr(6) || chr(7)
                   || chr(8) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(14) || chr(15)
                   || chr(16) || chr(17) || chr(18) || chr(19) || chr(20) || chr(21) || chr(22) || chr(23)
                   || chr(24) || chr(25) || chr(26) || chr(27) || chr(28) || chr(29) || chr(30) || chr(31)
                   || chr(32)) = '' AS blank
  FROM purchase_feed)
SELECT cust_ID, count(cust_ID) AS count FROM r WHERE NOT blank
GROUP BY cust_ID ORDER BY count DESC, cust_ID ASC NULLS LAST LIMIT 3
"""


def hot_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-key report: untyped CSV, named columns, top three keys in SQL.

    Keys stay strings, so '1', '01' and ' 1 ' are different keys.
    """
    names = ["cust_ID", "trans_ID", "num_items", "description", "total"]
    untyped = L.untyped_csv(tables.purchase_feed(spark, folder), width=5, names=names)
    return run_sql(spark, HOT_KEY_REPORT_QUERY, transactions=untyped)


LOAD_PURCHASE_FEED_SQL = (
    "SELECT file_name, line_no, cust_id, trans_id, num_items, description, total "
    f"FROM ({PARSED_PURCHASE_LINES_SQL}) p"
)
LOAD_SHOPPER_FEED_SQL = (
    "SELECT file_name, line_no, cust_id, name, age, gender, country_code, salary "
    f"FROM ({PARSED_SHOPPER_LINES_SQL}) s"
)


def load_purchase_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed purchase lines into a typed table, each file once."""
    table = work_dir(spark, "purchases-load")
    loads.load_feed(tables.purchase_feed(spark, folder), table, P.PURCHASE_LINE)
    return loads.loaded_rows(spark, table, P.PURCHASE_LINE)


def load_shopper_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed shopper lines into a typed table, each file once."""
    table = work_dir(spark, "shoppers-load")
    loads.load_feed(tables.shopper_feed(spark, folder), table, P.SHOPPER_LINE)
    return loads.loaded_rows(spark, table, P.SHOPPER_LINE)
