"""Ingesting edge-list text files as they arrive in a folder.

The stream tracks which files are new (the file source's checkpoint records
every file it handed out, so a restart processes each file exactly once).
Each micro-batch reads its new files with the same reader as the batch load,
writes malformed lines to ``quarantine/epoch=N`` and appends to
``edges/epoch=N`` only the distinct edges that no earlier epoch holds.  A
replayed epoch rewrites its own folders against the same earlier epochs, so
it yields the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from followrank.operators.tables import stored_parts
from followrank.sources.edge_text import distinct_valid_edges, quarantine_edge_lines, read_edge_text


# The fixed schema of Spark's binary-file source; only ``path`` is read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class EdgeIngestStore:
    def __init__(self, spark: SparkSession, root: str, source_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source_dir = source_dir

    def _read(self, part: str) -> DataFrame | None:
        folder = f"{self.root}/{part}"
        return self.spark.read.parquet(folder) if stored_parts(self.spark, folder) else None

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        # The batch holds one row per new file: its path (bounded by maxFilesPerTrigger).
        paths = [r["path"] for r in batch.select("path").collect()]
        if not paths:
            return
        self.ingest(read_edge_text(self.spark, self.source_dir, files=paths), epoch_id)

    def ingest(self, lines: DataFrame, epoch_id: int) -> None:
        """Adds the new edges of numbered lines and sets malformed lines aside."""
        quarantine_edge_lines(lines).write.mode("overwrite").parquet(f"{self.root}/quarantine/epoch={epoch_id}")
        new = distinct_valid_edges(lines)
        seen = self._read("edges")
        if seen is not None:
            new = new.join(seen.where(F.col("epoch") < epoch_id).select("src", "dst"), ["src", "dst"], "left_anti")
        new.write.mode("overwrite").parquet(f"{self.root}/edges/epoch={epoch_id}")

    def edges(self) -> DataFrame:
        seen = self._read("edges")
        if seen is None:
            return self.spark.createDataFrame([], "src bigint, dst bigint")
        return seen.select("src", "dst")

    def quarantine(self) -> DataFrame | None:
        return self._read("quarantine")


def run_line_ingest(lines: DataFrame, store: EdgeIngestStore, checkpoint_location: str) -> StreamingQuery:
    """Ingests a stream of already numbered lines (``line_id, file_name, line_no, value``) until none is left."""
    writer = lines.writeStream.foreachBatch(store.ingest).option("checkpointLocation", checkpoint_location)
    return writer.trigger(availableNow=True).start()


def run_edge_ingest(
    spark: SparkSession,
    source_dir: str,
    store: EdgeIngestStore,
    checkpoint_location: str,
    *,
    max_files_per_trigger: int = 16,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts the stream that ingests new text files under ``source_dir`` into ``store``."""
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .load(source_dir)
        .select("path")
    )
    writer = files.writeStream.foreachBatch(store.apply_batch).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
