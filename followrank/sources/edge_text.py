"""Edge-list text: reading, parsing, strict reading, quarantine and ingestion.

Lines come either from text files (``read_edge_text``) or from a table with the
columns ``line_id, file_name, line_no, value`` -- the shape ``read_edge_text``
returns.  Every function here is a narrow, per-line transformation except
``ingest_edge_lines``, which deduplicates edges with one shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from followrank.functions.ids import parse_edge

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_name", StringType(), False),
        StructField("line_no", LongType(), False),
        StructField("value", StringType(), False),
    ]
)

_URI_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_URI_SCHEME, "", path)


def read_edge_text(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """Reads every text file under ``path`` (or just ``files`` under it) as edge-list lines.

    Returns ``line_id, file_name, line_no, value``: ``file_name`` is relative to
    ``path``, ``line_no`` counts from 1 within its file and ``line_id`` numbers all
    lines in (file name, line) order.  Only ``\\n`` ends a line, so carriage
    returns stay in ``value``.  Files are split into blocks as usual; numbering
    needs one small table with a row per block, never the lines themselves on
    one task.
    """
    root = _strip_scheme(path).rstrip("/") + "/"
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(list(files) if files else path)
        .select(
            F.col("value"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mid"),
        )
    )
    # Within a task, rows of one file block arrive in order and take consecutive ids.
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_file = Window.partitionBy("_path").orderBy("_block")
    # One row per file block: the number of lines before it in its file.
    in_file = blocks.select(
        "_path", "_block", "_first", "_n", (F.sum("_n").over(by_file) - F.col("_n")).alias("_in_file")
    )
    # One row per file: the number of lines in earlier files.  The window runs in
    # one task over the file listing, which Spark's driver holds anyway to plan the scan.
    files = blocks.groupBy("_path").agg(F.sum("_n").alias("_file_n"))
    file_offsets = files.select(
        "_path", (F.sum("_file_n").over(Window.orderBy("_path")) - F.col("_file_n")).alias("_file_before")
    )
    offsets = in_file.join(file_offsets, "_path").select(
        "_path", "_block", "_first", "_in_file", (F.col("_file_before") + F.col("_in_file")).alias("_before")
    )
    rel = F.regexp_replace(
        F.regexp_replace(F.col("_path"), _URI_SCHEME, ""), "^" + re.escape(root), ""
    )
    return raw.join(offsets, ["_path", "_block"]).select(
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias("line_id"),
        F.url_decode(rel).alias("file_name"),
        (F.col("_in_file") + F.col("_mid") - F.col("_first") + 1).alias("line_no"),
        F.col("value"),
    )


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """One row per line: ``line_id, src, dst, valid``; src and dst are null when invalid."""
    src, dst = parse_edge(F.col("value"))
    parsed = lines.select("line_id", src.alias("a"), dst.alias("b"))
    valid = F.col("a").isNotNull() & F.col("b").isNotNull()
    return parsed.select(
        "line_id",
        F.when(valid, F.col("a")).alias("src"),
        F.when(valid, F.col("b")).alias("dst"),
        valid.alias("valid"),
    )


def _with_edge(lines: DataFrame, *keep: str) -> DataFrame:
    src, dst = parse_edge(F.col("value"))
    return lines.select(*keep, src.alias("src"), dst.alias("dst"))


def valid_edge_rows(lines: DataFrame) -> DataFrame:
    """``src, dst`` of every valid line, repeats kept; malformed lines are skipped.

    Invalid lines are dropped by a generator rather than a filter: a filter on
    the parsed ids would be pushed below the parse and evaluate it twice.
    """
    parsed = _with_edge(lines)
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return parsed.select(F.inline(F.when(ok, F.array(F.struct("src", "dst")))))


def quarantine_edge_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines, unchanged: ``line_id, file_name, line_no, value``."""
    src, dst = parse_edge(F.col("value"))
    return lines.where(src.isNull() | dst.isNull()).select("line_id", "file_name", "line_no", "value")


def _checked_edges(rows: DataFrame, ok: Column, src: Column, dst: Column, failure: Column) -> DataFrame:
    """``src, dst`` per row, failing on rows that are not ``ok``.

    The rows come out of a generator, which runs even if a later step needs only
    their number or one of the columns.
    """
    edge = F.array(F.struct(src.alias("src"), dst.alias("dst")))
    return rows.select(F.inline(F.when(ok, edge).otherwise(failure.cast("array<struct<src:bigint,dst:bigint>>"))))


def read_edge_list(lines: DataFrame) -> DataFrame:
    """Strict read: ``src, dst`` per line, repeats kept; fails on a malformed line.

    The failure names the file and line number of a malformed line it met.  The
    check is part of the same scan that produces the edges, so it costs no extra
    pass; whatever consumes the result triggers it.
    """
    parsed = _with_edge(lines, "file_name", "line_no", "value")
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    failure = F.raise_error(
        F.format_string(
            "malformed edge-list line %s:%d: %s",
            F.col("file_name"),
            F.col("line_no"),
            F.col("value"),
        )
    )
    return _checked_edges(parsed, ok, F.col("src"), F.col("dst"), failure)


def distinct_valid_edges(lines: DataFrame) -> DataFrame:
    """E: the distinct ``(src, dst)`` pairs of the valid lines."""
    return valid_edge_rows(lines).distinct()


def duplicate_edge_report(lines: DataFrame) -> DataFrame:
    """Edges listed by two or more valid lines: ``src, dst, n_lines``."""
    return (
        valid_edge_rows(lines)
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .where(F.col("n_lines") >= 2)
    )


@dataclass(frozen=True)
class IngestReport:
    lines_read: int
    valid_lines: int
    malformed_lines: int
    distinct_edges: int
    edge_table: str
    quarantine_table: str


def ingest_edge_lines(lines: DataFrame, edge_table: str, quarantine_table: str) -> IngestReport:
    """Loads lines into a table of distinct edges and a quarantine of malformed lines.

    Both tables are written whole with ``overwrite``, so a rerun after a stop
    leaves exactly the same tables.  Line counts are observed while the quarantine
    is written, and the edge count while the edges are written: two scans of the
    input, no extra actions.
    """
    src, dst = parse_edge(F.col("value"))
    flagged = lines.select(
        "line_id", "file_name", "line_no", "value", src.alias("src"), dst.alias("dst")
    ).withColumn("valid", F.col("src").isNotNull() & F.col("dst").isNotNull())
    line_counts = Observation("edge_line_counts")
    observed = flagged.observe(
        line_counts,
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(F.col("valid")).alias("valid_lines"),
    )
    (
        observed.where(~F.col("valid"))
        .select("line_id", "file_name", "line_no", "value")
        .write.mode("overwrite")
        .parquet(quarantine_table)
    )
    edge_counts = Observation("edge_counts")
    (
        flagged.select(F.inline(F.when(F.col("valid"), F.array(F.struct("src", "dst")))))
        .distinct()
        .observe(edge_counts, F.count(F.lit(1)).alias("distinct_edges"))
        .write.mode("overwrite")
        .parquet(edge_table)
    )
    lc, ec = line_counts.get, edge_counts.get
    return IngestReport(
        lines_read=int(lc["lines_read"]),
        valid_lines=int(lc["valid_lines"]),
        malformed_lines=int(lc["lines_read"]) - int(lc["valid_lines"]),
        distinct_edges=int(ec["distinct_edges"]),
        edge_table=edge_table,
        quarantine_table=quarantine_table,
    )


def edges_from_table(table: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Any table with two id columns as an edge list; null ids are rejected."""
    failure = F.raise_error(F.lit(f"edge with a null id in column {src!r} or {dst!r}"))
    ok = F.col(src).isNotNull() & F.col(dst).isNotNull()
    return _checked_edges(table, ok, F.col(src).cast("long"), F.col(dst).cast("long"), failure)
