"""Standalone jobs given input and output locations.

Run one with ``python -m tideline.plans.jobs <job> --input ... --output ...``
or call the functions from another program. Inputs are either line tables
(Parquet with ``seq, file, value``) or folders of raw text files.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import adclicks, clickstream, ingest, sensors, text
from tideline.plans.targets import add_target_options, hash_clients, jdbc_target, kafka_target
from tideline.session import get_session, new_work_dir
from tideline.sinks.files import write_lines, write_lines_hourly
from tideline.sinks.jdbc import JdbcTarget, upsert_jdbc
from tideline.sinks.keyvalue import write_hash_entries
from tideline.sinks.topics import KafkaTarget, publish
from tideline.sources.tables import LINE_SCHEMA, READING_SCHEMA
from tideline.sources.text_files import read_text_lines


def read_lines(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Raw lines as ``seq, file, value`` from a line table or a text folder.

    Text folders carry no arrival number; ``seq`` is then a unique id that
    increases within each file split.
    """
    if input_format == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    if input_format == "text":
        return read_text_lines(spark, path).select(F.col("line_id").alias("seq"), "file", "value")
    raise ValueError("input_format must be 'parquet' or 'text'")


def ad_clicks_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    """Count clicks per ad and province and write ``(ad_id:province,clicks)`` lines.

    The folder appears complete or not at all (Spark's commit protocol).
    Returns the counts as a lazy DataFrame.
    """
    counts = adclicks.ad_clicks_by_province(read_lines(spark, input_path, input_format))
    write_lines(adclicks.click_count_lines(counts), output_path)
    return counts


def ad_clicks_hourly_job(spark: SparkSession, input_path: str, root: str, input_format: str = "parquet") -> str:
    """Write the click-count lines into the hourly folder of the time of writing."""
    counts = adclicks.ad_clicks_by_province(read_lines(spark, input_path, input_format))
    return write_lines_hourly(adclicks.click_count_lines(counts), root)


def read_hourly_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of all hourly folders under ``root`` as ``bucket, line``."""
    return spark.read.text(f"{root}/*").select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/[^/]+$", 1).alias("bucket"),
        F.col("value").alias("line"),
    )


def ad_clicks_hourly_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-count lines written to an hourly folder under a new work folder, read back."""
    root = new_work_dir(spark, "ad_clicks_hourly")
    ad_clicks_hourly_job(spark, f"{tables_dir}/ad_click_lines.parquet", root)
    return read_hourly_lines(spark, root)


def word_count_job(spark: SparkSession, input_path: str, output_path: str, input_format: str = "text") -> DataFrame:
    """Word counts of every line of every file, written as Parquet ``word, n``."""
    counts = text.word_count(text.tokens(read_lines(spark, input_path, input_format), keep=()))
    counts.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def pv_total_job(spark: SparkSession, input_path: str, input_format: str = "parquet") -> int:
    """Total page views of a behaviour log."""
    return clickstream.pv_total(read_lines(spark, input_path, input_format)).first()["pv"]


def uv_daily_job(
    spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet",
    unit: str = "seconds", zone: str = "UTC",
) -> DataFrame:
    """Daily unique visitors written as Parquet ``day, uv``."""
    result = clickstream.uv_daily(read_lines(spark, input_path, input_format), unit, zone)
    result.write.mode("overwrite").parquet(output_path)
    return spark.read.parquet(output_path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Typed sensor readings ``seq, id, ts, vc``."""
    return spark.read.schema(READING_SCHEMA).parquet(path)


def sensor_store_upsert_job(spark: SparkSession, readings_path: str, target: JdbcTarget) -> DataFrame:
    """Upsert each sensor's latest reading into the keyed SQL table ``target``.

    The readings are reduced to one row per id before the merge, so running
    the job again over the same readings leaves the table unchanged. Returns
    the rows that were merged.
    """
    changes = sensors.latest_for_store(read_readings(spark, readings_path)).persist()
    try:
        upsert_jdbc(changes, target)
        return changes
    finally:
        changes.unpersist()


def sensor_hash_job(
    spark: SparkSession, readings_path: str, client_factory, hash_name: str = sensors.DEFAULT_HASH
) -> None:
    """Set one hash field per sensor to its last-arrived reading as JSON."""
    write_hash_entries(sensors.hash_entries(read_readings(spark, readings_path), hash_name), client_factory)


def sensor_topic_job(spark: SparkSession, readings_path: str, target: KafkaTarget) -> None:
    """Publish every reading as a keyless JSON message."""
    publish(sensors.topic_messages(read_readings(spark, readings_path)), target.bootstrap_servers, target.topic,
            target.acks)


INGESTERS = {
    "behavior": (ingest.ingest_behavior, ingest.behavior_quarantine),
    "ad_clicks": (ingest.ingest_ad_clicks, ingest.ad_click_quarantine),
    "sensor": (ingest.ingest_sensor_drop, ingest.sensor_line_quarantine),
}


def ingest_job(
    spark: SparkSession,
    kind: str,
    input_path: str,
    output_path: str,
    quarantine_path: str | None = None,
    input_format: str = "parquet",
    on_malformed: str = "drop",
) -> DataFrame:
    """Parse raw lines into a typed table and, optionally, a quarantine table.

    The two outputs are two scans of the input rather than one cached copy:
    re-reading two columns of Parquet costs less than caching a whole log
    that may not fit in the cluster's memory.
    """
    ingest_fn, quarantine_fn = INGESTERS[kind]
    lines = read_lines(spark, input_path, input_format)
    ingest_fn(lines, on_malformed=on_malformed).write.mode("overwrite").parquet(output_path)
    if quarantine_path:
        quarantine_fn(lines).write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(output_path)


# --- the same jobs over a folder of tables, written under a new work folder and read back ---


def _ingested(spark: SparkSession, kind: str, input_path: str) -> DataFrame:
    return ingest_job(spark, kind, input_path, new_work_dir(spark, f"ingested-{kind}"))


def _quarantined(spark: SparkSession, kind: str, input_path: str) -> DataFrame:
    path = new_work_dir(spark, f"quarantine-{kind}")
    INGESTERS[kind][1](read_lines(spark, input_path)).write.parquet(path)
    return spark.read.parquet(path)


def behavior_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed behaviour log."""
    return _ingested(spark, "behavior", f"{tables_dir}/behavior_lines.parquet")


def ad_click_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed ad-click log."""
    return _ingested(spark, "ad_clicks", f"{tables_dir}/ad_click_lines.parquet")


def sensor_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed sensor log."""
    return _ingested(spark, "sensor", f"{tables_dir}/sensor_lines.parquet")


def behavior_quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected behaviour lines with the reason."""
    return _quarantined(spark, "behavior", f"{tables_dir}/behavior_lines.parquet")


def ad_click_quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected ad-click lines with the reason."""
    return _quarantined(spark, "ad_clicks", f"{tables_dir}/ad_click_lines.parquet")


def sensor_quarantine_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected sensor lines with the reason."""
    return _quarantined(spark, "sensor", f"{tables_dir}/sensor_lines.parquet")


def ad_click_report(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Clicks per ad and province, also written as text lines to ``output_path`` (a new work folder by default)."""
    return ad_clicks_job(spark, f"{tables_dir}/ad_click_lines.parquet", output_path or new_work_dir(spark, "ad-click-lines"))


def main(argv: list[str] | None = None) -> None:
    """Command line: run one job over the given input and output locations."""
    parser = argparse.ArgumentParser(prog="tideline.plans.jobs")
    parser.add_argument("job", choices=["ad-clicks", "ad-clicks-hourly", "word-count", "pv-total", "uv-daily",
                                        "ingest-behavior", "ingest-ad-clicks", "ingest-sensor", "sensor-store-upsert",
                                        "sensor-topic", "sensor-hash"])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output")
    parser.add_argument("--quarantine")
    parser.add_argument("--format", default=None, choices=["parquet", "text"])
    parser.add_argument("--on-malformed", default="drop", choices=list(ingest.ON_MALFORMED))
    parser.add_argument("--master")
    add_target_options(parser)
    args = parser.parse_args(argv)
    spark = get_session("tideline-" + args.job, master=args.master)
    fmt = args.format or ("text" if args.job == "word-count" else "parquet")
    if args.job == "ad-clicks":
        ad_clicks_job(spark, args.input, args.output, fmt)
    elif args.job == "ad-clicks-hourly":
        print(ad_clicks_hourly_job(spark, args.input, args.output, fmt))
    elif args.job == "word-count":
        word_count_job(spark, args.input, args.output, fmt)
    elif args.job == "pv-total":
        print(json.dumps({"pv": pv_total_job(spark, args.input, fmt)}))
    elif args.job == "uv-daily":
        uv_daily_job(spark, args.input, args.output, fmt)
    elif args.job == "sensor-store-upsert":
        sensor_store_upsert_job(spark, args.input, jdbc_target(args))
    elif args.job == "sensor-topic":
        sensor_topic_job(spark, args.input, kafka_target(args))
    elif args.job == "sensor-hash":
        sensor_hash_job(spark, args.input, hash_clients(args))
    else:
        kind = {"ingest-behavior": "behavior", "ingest-ad-clicks": "ad_clicks", "ingest-sensor": "sensor"}[args.job]
        ingest_job(spark, kind, args.input, args.output, args.quarantine, fmt, args.on_malformed)


if __name__ == "__main__":
    main()
