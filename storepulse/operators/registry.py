"""Device readings against the device registry: coverage and operating ranges.

A device has few registrations (one, or a few after repairs), so the
registry is first turned into non-overlapping validity segments per device:
every installation and retirement time is a boundary, and within a segment
the set of registrations in service does not change. Each reading then
matches at most one segment through an equi-join on the device code plus a
range condition, so no per-reading ranking is needed afterwards. The segment
table grows with the registry, not with the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions import day_grain, numeric_temperature, parse_order_time


def registration_segments(registry: DataFrame) -> DataFrame:
    """Per device, segments [seg_start, seg_end) with the registration in service.

    ``seg_end`` is NULL for the open last segment. In each segment the chosen
    registration is the latest-installed one in service (ties: higher key);
    segments where none is in service are left out.
    """
    bounds = (registry.select("device_id", F.col("installed_at").alias("b"))
              .unionByName(registry.where(F.col("retired_at").isNotNull())
                           .select("device_id", F.col("retired_at").alias("b")))
              .distinct())
    w = Window.partitionBy("device_id").orderBy("b")
    segments = bounds.select("device_id", F.col("b").alias("seg_start"),
                             F.lead("b").over(w).alias("seg_end"))
    seg = segments.alias("g")
    reg = registry.alias("r")
    in_service = seg.join(
        reg, (F.col("g.device_id") == F.col("r.device_id"))
        & (F.col("r.installed_at") <= F.col("g.seg_start"))
        & (F.col("r.retired_at").isNull() | (F.col("r.retired_at") > F.col("g.seg_start"))),
        "inner")
    chosen = in_service.groupBy("g.device_id", "g.seg_start", "g.seg_end").agg(
        F.max_by(F.struct("r.device_key", "r.temp_low_c", "r.temp_high_c", "r.installed_at",
                          "r.firmware"),
                 F.struct("r.installed_at", "r.device_key")).alias("reg"))
    return chosen.select(
        F.col("device_id"), "seg_start", "seg_end",
        F.col("reg.device_key").alias("device_key"),
        F.col("reg.temp_low_c").alias("temp_low_c"),
        F.col("reg.temp_high_c").alias("temp_high_c"),
        F.col("reg.firmware").alias("firmware"),
    )


def _with_segment(readings: DataFrame, segments: DataFrame, how: str) -> DataFrame:
    """Readings joined to the segment covering their time. Spark
    broadcasts the segments while their size allows, and beyond that splits the
    readings of a frequent device over several tasks."""
    r = readings.alias("x")
    g = segments.alias("g")
    cond = ((F.col("x.DeviceID") == F.col("g.device_id"))
            & (F.col("g.seg_start") <= F.col("x._t"))
            & (F.col("g.seg_end").isNull() | (F.col("x._t") < F.col("g.seg_end"))))
    return r.join(g, cond, how)


def unregistered_device_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per device, readings taken when no registration of it was in service.

    Readings whose time does not parse are ignored; ``never_registered`` is
    true when the registry has no row for the device at all.
    """
    t = (readings.select("DeviceID", parse_order_time("OrderTime").alias("_t"))
         .where(F.col("_t").isNotNull()))
    uncovered = _with_segment(t, registration_segments(registry), "left_anti")
    counts = uncovered.groupBy("DeviceID").agg(F.count(F.lit(1)).alias("uncovered_readings"))
    known = registry.select(F.col("device_id").alias("DeviceID")).distinct().withColumn(
        "_known", F.lit(True))
    return counts.join(known, "DeviceID", "left").select(
        "DeviceID", "uncovered_readings", F.col("_known").isNull().alias("never_registered"))


def device_out_of_range_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per (device, day), readings outside the registered operating range.

    Below temp_low_c, or above temp_high_c when that is set. Readings without
    a registration in service, a parsable time or a numeric temperature are
    left out. Only (device, day) groups with an out-of-range reading appear.
    """
    t = (readings.select("DeviceID", parse_order_time("OrderTime").alias("_t"),
                         numeric_temperature("Temperature").alias("_temp"))
         .where(F.col("_t").isNotNull() & F.col("_temp").isNotNull()))
    matched = _with_segment(t, registration_segments(registry), "inner")
    out = ((F.col("_temp") < F.col("temp_low_c"))
           | (F.col("temp_high_c").isNotNull() & (F.col("_temp") > F.col("temp_high_c"))))
    per_day = matched.groupBy(F.col("x.DeviceID").alias("DeviceID"),
                              day_grain("x._t").alias("order_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(out).alias("out_of_range"))
    return per_day.where(F.col("out_of_range") > 0)


def registry_firmware_drift(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose reported firmware differs from the registration in service.

    One row per (DeviceID, device_key, registered firmware, reported firmware)
    with a difference (NULL differs from a value): the number of readings.
    Readings without a parsable time or a registration in service are left out.
    """
    t = (readings.select("DeviceID", "FirmwareVersion", parse_order_time("OrderTime").alias("_t"))
         .where(F.col("_t").isNotNull()))
    matched = _with_segment(t, registration_segments(registry), "inner")
    drift = matched.where(~F.col("x.FirmwareVersion").eqNullSafe(F.col("g.firmware")))
    return drift.groupBy(F.col("x.DeviceID").alias("DeviceID"), F.col("g.device_key").alias("device_key"),
                         F.col("g.firmware").alias("registered_firmware"),
                         F.col("x.FirmwareVersion").alias("reported_firmware")).agg(
        F.count(F.lit(1)).alias("readings"))


# Reference SQL (DuckDB): registry rows with UTC timestamps, then the two
# coverage queries stated directly over registrations (no segments).
REGISTRY_SQL = r"""
reg AS (
  SELECT device_key, device_id, store_code, device_type, model, firmware,
         timezone('UTC', installed_at) AS installed_at, timezone('UTC', retired_at) AS retired_at,
         temp_low_c, temp_high_c, timezone('UTC', updated_at) AS updated_at
  FROM device_registry
)"""
UNREGISTERED_DEVICE_READINGS_SQL = """
SELECT DeviceID, COUNT(*) AS uncovered_readings,
       DeviceID NOT IN (SELECT device_id FROM reg) AS never_registered
FROM (SELECT DeviceID, sp_parse_time(OrderTime) AS t FROM readings) rt
WHERE t IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM reg WHERE reg.device_id = rt.DeviceID AND reg.installed_at <= rt.t
                      AND (reg.retired_at IS NULL OR rt.t < reg.retired_at))
GROUP BY DeviceID"""
DEVICE_OUT_OF_RANGE_READINGS_SQL = """
SELECT DeviceID, sp_date(t) AS order_date, COUNT(*) AS readings,
       COUNT(*) FILTER (WHERE temp < temp_low_c OR (temp_high_c IS NOT NULL AND temp > temp_high_c))
         AS out_of_range
FROM (SELECT rt.*, reg.temp_low_c, reg.temp_high_c,
             row_number() OVER (PARTITION BY rt.rid ORDER BY reg.installed_at DESC,
                                reg.device_key DESC) AS rn
      FROM (SELECT row_number() OVER () AS rid, DeviceID, sp_parse_time(OrderTime) AS t,
                   sp_temperature(Temperature) AS temp FROM deduped_readings) rt
      JOIN reg ON reg.device_id = rt.DeviceID AND reg.installed_at <= rt.t
              AND (reg.retired_at IS NULL OR rt.t < reg.retired_at)
      WHERE rt.t IS NOT NULL AND rt.temp IS NOT NULL)
WHERE rn = 1
GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE temp < temp_low_c
                        OR (temp_high_c IS NOT NULL AND temp > temp_high_c)) > 0"""
REGISTRY_FIRMWARE_DRIFT_SQL = """
SELECT DeviceID, device_key, firmware AS registered_firmware, FirmwareVersion AS reported_firmware,
       COUNT(*) AS readings
FROM (SELECT rt.*, reg.device_key, reg.firmware,
             row_number() OVER (PARTITION BY rt.rid ORDER BY reg.installed_at DESC,
                                reg.device_key DESC) AS rn
      FROM (SELECT row_number() OVER () AS rid, DeviceID, FirmwareVersion,
                   sp_parse_time(OrderTime) AS t FROM deduped_readings) rt
      JOIN reg ON reg.device_id = rt.DeviceID AND reg.installed_at <= rt.t
              AND (reg.retired_at IS NULL OR rt.t < reg.retired_at)
      WHERE rt.t IS NOT NULL)
WHERE rn = 1 AND FirmwareVersion IS DISTINCT FROM firmware
GROUP BY 1, 2, 3, 4"""
