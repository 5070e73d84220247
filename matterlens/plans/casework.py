"""Jobs around the caseload that store tables beside their report.

Each takes ``(spark, source_dir)`` and writes under ``out_dir``, by default a
folder per source beside the session's shared checkpoints.  A rerun replaces
earlier output.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matterlens.config import AS_OF
from matterlens.operators import activity_times, cleaning, identity, quarantine, workload
from matterlens.plans import models, refresh, reports
from matterlens.plans.output import output_dir
from matterlens.schema import TABLES
from matterlens.sources.extract import Extract, write_table
from matterlens.streaming.activity import case_activity, follow_activities
from matterlens.streaming.inactivity import follow_spells
from matterlens.streaming.inactivity import inactivity_alerts as alerts_of


def quarantine_extract(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the accepted and the quarantined rows of every raw table apart; return the broken rules by row.

    Each table is tested and written once, under ``<table>/accepted=true`` and
    ``<table>/accepted=false``, with its own columns and ``reasons``.
    """
    x = extract if extract is not None else Extract(spark, source_dir)
    target = output_dir(spark, out_dir, "quarantine_extract", source_dir)
    tables = {name: x.raw(name) for name in TABLES}
    found = []
    for name in TABLES:
        def keep(missing: DataFrame, column: str, name: str = name) -> DataFrame:
            write_table(missing, f"{target}/_missing/{name}/{column}")
            return spark.read.schema(missing.schema).parquet(f"{target}/_missing/{name}/{column}")

        tested = quarantine.with_reasons(tables, name, keep)
        tested.withColumn("accepted", F.size("reasons") == 0).write.mode("overwrite").partitionBy("accepted").parquet(f"{target}/{name}")
        schema = T.StructType([*tested.schema.fields, T.StructField("accepted", T.BooleanType())])
        bad = spark.read.schema(schema).parquet(f"{target}/{name}").where("NOT accepted")
        found.append(bad.select(F.lit(name).alias("table_name"), F.col(bad.columns[0]).cast("string").alias("row_id"), F.explode("reasons").alias("reason")))
    return reduce(DataFrame.unionByName, found).distinct()


def rebalance_caseloads(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None) -> DataFrame:
    """Target backlog of every case manager; also stores which matter goes from whom to whom (``hand_over``)."""
    x = extract if extract is not None else Extract(spark, source_dir)
    target = output_dir(spark, out_dir, "rebalance_caseloads", source_dir)
    write_table(workload.rebalance_caseloads(x.case_managers, x.clean_matters), f"{target}/caseloads")
    caseloads = spark.read.parquet(f"{target}/caseloads")
    write_table(workload.hand_over(caseloads, x.clean_matters), f"{target}/hand_over")
    return caseloads


def learned_client_match(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None) -> DataFrame:
    """Pairs of client records that are probably one person, scored by learned weights; also stores the weights (``weights``)."""
    x = extract if extract is not None else Extract(spark, source_dir)
    target = output_dir(spark, out_dir, "learned_client_match", source_dir)
    write_table(identity.comparable_fields(x.claimants), f"{target}/people")
    people = spark.read.parquet(f"{target}/people")
    weights = identity.learn_weights(identity.pattern_counts(people), people.count())
    rows = [(field, weights.p, m, u) for field, m, u in zip(identity.FIELDS, weights.m, weights.u)]
    write_table(spark.createDataFrame(rows, "field string, p double, m double, u double").coalesce(1), f"{target}/weights")
    write_table(identity.likely_pairs(people, weights), f"{target}/pairs")
    return spark.read.parquet(f"{target}/pairs")


def resolve_clients(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None) -> DataFrame:
    """The person behind every client record; also stores the raw matters under that person, and the pairs to review."""
    x = extract if extract is not None else Extract(spark, source_dir)
    target = output_dir(spark, out_dir, "resolve_clients", source_dir)
    pairs = learned_client_match(spark, source_dir, x, f"{target}/match")
    write_table(identity.resolve_clients(x.claimants, pairs), f"{target}/persons")
    persons = spark.read.parquet(f"{target}/persons")
    write_table(cleaning.remap_client_keys(x.matters, persons.withColumnRenamed("person_id", "surviving_client_id")), f"{target}/matters")
    write_table(pairs.where("decision = 'review'"), f"{target}/review")
    return persons


def activity_time_outliers(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Activities that took far longer than is usual for their type; also keeps a sketch of each month's times (``times``).

    With ``since``, the first day of a month, only activities from then on are read
    and judged; earlier months keep the sketches of an earlier run with this ``out_dir``.
    """
    x = extract if extract is not None else Extract(spark, source_dir)
    kept = f"{output_dir(spark, out_dir, 'activity_time_outliers', source_dir)}/times"
    activities = x.activities if since is None else x.activities.where(F.col("activity_date") >= F.lit(since))
    sketches = activity_times.monthly_time_sketches(activities)
    months = sketches.repartition("month").write.mode("overwrite").partitionBy("month")
    months.option("partitionOverwriteMode", "static" if since is None else "dynamic").parquet(kept)
    usual = activity_times.usual_times(spark.read.schema(sketches.schema).parquet(kept))
    return activity_times.activity_time_outliers(activities, usual)


def live_case_activity(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None) -> DataFrame:
    """Touchpoints, logged minutes and latest activity of every matter, read as a stream.

    Give the same ``out_dir`` again to take in only files that have arrived
    since; without one, every call starts afresh.
    """
    target = out_dir or f"{output_dir(spark, None, 'live_case_activity', source_dir)}/{uuid.uuid4().hex}"
    # A pattern, as a stream does not take the path of a single file.
    follow_activities(spark, f"{source_dir.rstrip('/')}/activities.parque[t]", target)
    return case_activity(spark, target)


def inactivity_alerts(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None, as_of: dt.date = AS_OF) -> DataFrame:
    """One alert per spell in which an open matter lay idle for more than 30 days, with activities read as a stream.

    Give the same ``out_dir`` again to take in only files that have arrived since;
    its ``log`` tells when each alert was raised, resumed or withdrawn.
    """
    x = extract if extract is not None else Extract(spark, source_dir, as_of=as_of)
    target = out_dir or f"{output_dir(spark, None, 'inactivity_alerts', source_dir)}/{uuid.uuid4().hex}"
    source = source_dir.rstrip("/")
    follow_spells(spark, f"{source}/activities.parque[t]", f"{source}/matters.parque[t]", target)
    return alerts_of(spark.read.parquet(f"{target}/log"), x.clean_matters, as_of)


def plain_number(number: Column) -> Column:
    """A number as text without an exponent, whatever its size: ``1.5E21`` becomes 1500000000000000000000."""
    text = number.cast("string")
    sign, lead, rest, power = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+)E(-?\d+)$", group) for group in range(1, 5))
    rest, power = F.regexp_replace(rest, "^0$", ""), power.try_cast("int")
    whole = F.concat(lead, F.rpad(F.left(rest, power), power, "0"))
    part = F.when(F.length(rest) > power, F.concat(F.lit("."), F.substr(rest, power + 1))).otherwise("")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), lead, rest)
    return F.when(power.isNull(), text).otherwise(F.concat(sign, F.when(power < 0, small).otherwise(F.concat(whole, part))))


def _as_text(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    return (plain_number(c) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else c.cast("string")).alias(field.name)


def write_csv(result: DataFrame, path: str) -> int:
    """Write a result as standard CSV, replacing earlier files; return the rows counted in the files.

    Text is kept exactly; an empty string is ``""`` and NULL an empty field.  In a
    result of one column a NULL row is an empty line.  Spark's writer leaves such
    lines out and its reader passes over them, so they are written as text
    (``.txt`` files) and their number is noted on the way.
    """
    rows, noted = result.select(*map(_as_text, result.schema.fields)), Observation()
    if len(rows.columns) == 1:
        name = rows.columns[0]
        # The writer's own form of a value, line breaks included; what needs no quotes stays bare.
        quoted = F.concat(F.lit('"'), F.replace("value", F.lit('"'), F.lit('""')), F.lit('"'))
        field = lambda value: F.when(value.rlike(r'^$|[",\r\n]'), quoted).otherwise(value)
        lines = rows.toDF("value").observe(noted, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("blank"))
        heading = '"' + name.replace('"', '""') + '"' if re.search(r'[",\r\n]', name) else name

        def headed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_arrays([pa.array([heading])], ["value"])
            for batch in batches:
                yield pa.RecordBatch.from_arrays([batch.column(0)], ["value"])

        text = lines.select(F.coalesce(field(F.col("value")), F.lit("")).alias("value")).mapInArrow(headed, "value string")
        text.write.mode("overwrite").text(path)
    else:
        write_table(rows.observe(noted, F.count(F.lit(1)).alias("rows"), F.lit(0).alias("blank")), path, fmt="csv")
    read = result.sparkSession.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    found, expected = read.count() + noted.get["blank"], noted.get["rows"]
    if found != expected:
        raise RuntimeError(f"{path} holds {found} rows of {expected}")
    return found


def export_csv(spark: SparkSession, source_dir: str, extract: Extract | None = None, out_dir: str | None = None,
               queries: tuple[str, ...] = ("dedup_clients", "clean_extract", "demand_forecast")) -> DataFrame:
    """Write the results of the named jobs as standard CSV, one folder each; return the rows counted in the files."""
    target = output_dir(spark, out_dir, "export_csv", source_dir)
    jobs = {name: job for module in (reports, refresh, models) for name, job in vars(module).items() if callable(job)}
    counts = [(name, write_csv(jobs[name](spark, source_dir, extract), f"{target}/{name}")) for name in queries]
    return spark.createDataFrame(counts, "query_name string, row_count long")
