"""Import of name records that are delivered as packed archives, each named by its hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import people
from marketlens.sources.archives import archived_records
from marketlens.streaming.jobs import AVAILABLE_NOW, _start, read_batches, stream_session, write_batch

REPORT = "archive string, valid_count bigint, rejected_count bigint, problem string"


def start_name_archives(records: DataFrame, out: str, checkpoint: str, trigger: str | None = "10 seconds") -> StreamingQuery:
    """Store the valid records of each archive in ``<out>/records`` as state, gender, year and name,
    the others in ``<out>/quarantine``, and a count of both in ``<out>/report``.

    An archive that cannot be read, or only in part, has its ``problem`` in the report; the stream goes on.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        rows = people.with_fields(batch, "record").withColumn("valid", people.valid_record()).persist()
        try:
            fields = F.col("fields")
            write_batch(rows.where("valid").select("archive", "place", F.get(fields, 0).alias("state"), F.get(fields, 1).alias("gender"),
                                                   F.get(fields, 2).cast("int").alias("year"), F.get(fields, 3).alias("name")),
                        out, "records", batch_id)
            write_batch(rows.where("not valid and record is not null").select("archive", "place", "record"),
                        out, "quarantine", batch_id)
            write_batch(rows.groupBy("archive").agg(
                F.count_if("valid").alias("valid_count"), F.count_if(~F.col("valid") & F.col("record").isNotNull()).alias("rejected_count"),
                F.max("problem").alias("problem")), out, "report", batch_id)
        finally:
            rows.unpersist()

    return _start(records.writeStream.foreachBatch(each), checkpoint, trigger)


def archive_report(spark: SparkSession, out: str) -> DataFrame:
    """``(archive_hour, valid_count, rejected_count, problem)`` of each archive read so far."""
    return read_batches(spark, out, "report", REPORT).select(
        F.to_timestamp(F.substring("archive", 1, 10), "yyyyMMddHH").alias("archive_hour"),
        "valid_count", "rejected_count", "problem")


def import_name_archives(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read the archives in ``folder`` that an earlier call with the same ``out`` has not, and report all."""
    records = archived_records(stream_session(spark), folder, f"{out}/_archives")
    start_name_archives(records, out, f"{out}/_checkpoint", AVAILABLE_NOW).awaitTermination()
    return archive_report(spark, out)
