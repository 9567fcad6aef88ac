"""A lake that is archived into, appended to and compacted at the same time.

Readers use one catalog view. Behind it lie the parts that were added since
the last compaction, one partition of a catalog table each, and the compacted
files of all earlier parts. Every change becomes visible in one catalog
operation: a part when its partition is added, a compaction when the view is
replaced. So a reader sees each row exactly once at any moment.

Micro-batches of the archiver are parts numbered by batch id; a batch that
runs again after a failure finds its part there and is skipped. Batch appends
have negative numbers. Archive with one stream per lake, and run one
compaction at a time. The tables must be in a catalog that outlives the
session, such as a Hive metastore, for a restart in a new one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dronewatch.operators import messages
from dronewatch.schemas import REPORT, REPORT_COLUMNS
from dronewatch.sources.lake import write_packed

COLUMNS = ", ".join(REPORT_COLUMNS)


def create(spark: SparkSession, name: str, path: str) -> None:
    """An empty lake under `path`, read as the view `name`; an existing one is left as it is."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in REPORT.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name}_parts ({fields}, part BIGINT) USING parquet "
              f"PARTITIONED BY (part) LOCATION '{path}/parts'")
    spark.sql(f"CREATE VIEW IF NOT EXISTS {name} TBLPROPERTIES ('compacted' = '', 'covered' = '') "
              f"AS SELECT {COLUMNS} FROM {name}_parts")


def _parts(spark: SparkSession, name: str) -> set[int]:
    """Numbers of the parts in the catalog: those added since the compaction before the last."""
    return {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}_parts").collect()}


def _add(reports: DataFrame, name: str, path: str, part: int) -> None:
    folder = f"{path}/parts/part={part}"
    reports.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(folder)
    reports.sparkSession.sql(f"ALTER TABLE {name}_parts ADD PARTITION (part = {part}) LOCATION '{folder}'")


def append(reports: DataFrame, name: str, path: str) -> None:
    """Add a batch of reports to the lake."""
    _add(reports, name, path, -(uuid.uuid4().int >> 66) - 1)


def archive(records: DataFrame, name: str, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Archive a report stream; undecodable messages go to `<path>/rejects` with a reason.

    Each message is decoded once for both outputs.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id in _parts(batch.sparkSession, name):
            return
        decoded = messages.decode_reports(batch).persist()
        try:
            messages.rejects(decoded).write.mode("overwrite").parquet(f"{path}/rejects/part={batch_id}")
            _add(decoded.filter(F.col("reason").isNull()), name, path, batch_id)
        finally:
            decoded.unpersist()

    return records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def compact(spark: SparkSession, name: str, path: str, target_file_bytes: int = 512 * 1024 * 1024) -> None:
    """Rewrite all parts there are now as files of about `target_file_bytes` and switch the view to them.

    Parts that arrive meanwhile stay beside them. Catalog entries of covered
    parts go at the next compaction, when no reader still plans with the view
    before this one; the newest batch keeps its entry, as it may run again.
    Files are left for readers still running.
    """
    about = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    covered = {int(p) for p in about["covered"].split(",") if p}
    parts = _parts(spark, name)
    for part in covered & parts - {max(parts, default=0)}:
        spark.sql(f"ALTER TABLE {name}_parts DROP PARTITION (part = {part})")
        parts.discard(part)
    new = sorted(parts - covered)
    if not new:
        return
    rows = spark.table(f"{name}_parts").filter(F.col("part").isin(new)).select(*REPORT_COLUMNS)
    if about["compacted"]:
        rows = rows.unionByName(spark.table(about["compacted"]))
    version = f"{name}_compacted_{uuid.uuid4().hex}"
    write_packed(rows, f"{path}/{version}", target_file_bytes)
    spark.catalog.createTable(version, path=f"{path}/{version}", source="parquet", schema=REPORT)
    listed = ",".join(str(p) for p in sorted(parts))
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('compacted' = '{version}', 'covered' = '{listed}') AS "
              f"SELECT {COLUMNS} FROM {version} UNION ALL "
              f"SELECT {COLUMNS} FROM {name}_parts WHERE part NOT IN ({listed})")
