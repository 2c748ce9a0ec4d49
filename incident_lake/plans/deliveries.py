"""Questions that the order of arrival answers: reporting delays and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incident_lake.functions import casualty_count, parse_us_date
from incident_lake.settings import DEFAULT, METRICS, Settings


def first_reports(deliveries: DataFrame) -> DataFrame:
    """Each crash by its first dated line: (date, delay_days). Later repeats and corrections don't count."""
    date, date_ok = parse_us_date(F.col("crash_date"))
    dated = deliveries.where(F.col("crash_date").isNotNull()).where(date_ok)
    first = dated.groupBy("collision_id").agg(F.min_by(F.struct(date.alias("date"), "received_at"), "arrival_id").alias("f"))
    return first.select("f.date", F.date_diff(F.to_date("f.received_at"), F.col("f.date")).alias("delay_days"))


def reporting_delay(deliveries: DataFrame) -> DataFrame:
    """Crashes by days from crash to first report, with the share reported by then."""
    by_delay = first_reports(deliveries).groupBy("delay_days").agg(F.count("*").alias("crashes"))
    # One row for each delay that occurs, a few thousand at most.
    so_far, all_days = Window.orderBy("delay_days"), Window.partitionBy()
    return by_delay.withColumn("share_received", F.sum("crashes").over(so_far) / F.sum("crashes").over(all_days))


def gold_completeness(deliveries: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Crashes to expect for each recent date once all late reports are in.

    Recent dates can't show their long delays yet, so a plain share of past delays would count too many reports as
    punctual. Instead, for each delay k, only dates that are at least k days old tell how many of the crashes known by
    then arrived just then. What a date has received is the product of what those chances leave for all delays that
    it hasn't reached. Dates older than the longest delay are complete and left out.

    The windows run over days and delays, a few thousand rows at most, never over crashes.
    """
    today = deliveries.agg(F.max(F.to_date("received_at"))).first()[0]
    crashes = first_reports(deliveries).where(F.col("date") >= F.lit(settings.min_date))
    cells = crashes.groupBy("date", "delay_days").agg(F.count("*").alias("n"))
    age = F.date_diff(F.lit(today).cast("date"), F.col("date"))
    # A crash with delay d on a date of age a is known at every delay from d to a.
    enters = cells.groupBy(F.col("delay_days").alias("k")).agg(F.sum("n").alias("arrived"), F.sum("n").alias("change"))
    leaves = cells.groupBy((age + 1).alias("k")).agg(F.lit(0).alias("arrived"), (-F.sum("n")).alias("change"))
    steps = enters.unionAll(leaves).groupBy("k").agg(F.sum("arrived").alias("arrived"), F.sum("change").alias("change"))
    known = F.sum("change").over(Window.orderBy("k"))
    delays = steps.withColumn("known", known).where("arrived > 0").select("k", (1 - F.col("arrived") / F.col("known")).alias("left"))
    dates = cells.groupBy("date").agg(F.sum("n").alias("crashes_received")).withColumn("k", age)
    # In one order of falling k, a date comes just before the delay of its own age, which it has reached.
    line = dates.withColumn("left", F.lit(None).cast("double")).unionByName(delays, allowMissingColumns=True)
    longer = Window.orderBy(F.desc("k"), F.col("date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    line = line.withColumns({"share_received": F.product("left").over(longer), "longer": F.count("left").over(longer)})
    recent = line.where(F.col("date").isNotNull() & (F.col("longer") > 0))
    expected = F.try_divide("crashes_received", "share_received").alias("crashes_expected")
    return recent.select("date", "crashes_received", "share_received", expected)


def collision_history(deliveries: DataFrame) -> DataFrame:
    """Every version of each collision report with the time it was valid.

    A line starts a version if it differs from the line before it in anything but its arrival. Versions count from 1;
    the last one is valid until further notice (null).
    """
    values = [c for c in deliveries.columns if c not in ("arrival_id", "received_at", "collision_id")]
    by_arrival = Window.partitionBy("collision_id").orderBy("arrival_id")
    line = F.struct(*values)
    starts = deliveries.withColumn("same", F.lag(line).over(by_arrival).eqNullSafe(line)).where(~F.col("same"))
    return starts.select(
        "collision_id",
        F.row_number().over(by_arrival).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(by_arrival).alias("valid_to"),
        *values,
    )


def corrected_resends(
    deliveries: DataFrame, holidays: DataFrame, weather: DataFrame, settings: Settings = DEFAULT
) -> DataFrame:
    """Latest line of each id whose lines differ in a casualty count, and what gold would change by it.

    Gold counts every line, once for each pair of a holiday and a weather row of its date. The changes are what
    the latest line adds to it less what all lines of the id add.
    """
    date, date_ok = parse_us_date(F.col("crash_date"))
    lines = deliveries.where(date_ok).select(
        "collision_id",
        "arrival_id",
        "crash_date",
        "borough",
        "zip_code",
        *(casualty_count(F.col(m)).alias(m) for m in METRICS),
        date.alias("date"),
    )
    per_day = [t.groupBy("date").agg(F.count("*").alias(n)) for t, n in ((holidays, "h"), (weather, "w"))]
    lines = lines.join(per_day[0], "date", "left").join(per_day[1], "date", "left")
    times = F.when(F.col("date") >= F.lit(settings.min_date), F.coalesce("h", F.lit(1)) * F.coalesce("w", F.lit(1)))
    lines = lines.withColumn("times", F.coalesce(times, F.lit(0)))
    adds = {
        "gold_crashes_change": F.col("times"),
        "gold_injured_change": F.col("times") * F.col("number_of_persons_injured"),
        "gold_killed_change": F.col("times") * F.col("number_of_persons_killed"),
    }
    counts = F.struct(*METRICS)
    kept = ["arrival_id", "crash_date", "borough", "zip_code", *METRICS]
    ids = lines.withColumns(adds).groupBy("collision_id").agg(
        F.max_by(F.struct(*kept, *adds), "arrival_id").alias("last"),
        F.min(counts).alias("least"),
        F.max(counts).alias("most"),
        *(F.sum(name).alias(name) for name in adds),
    )
    return ids.where("least <> most").select(
        "collision_id",
        *(F.col(f"last.{c}").alias(c) for c in kept),
        *((F.col(f"last.{c}") - F.col(c)).cast("bigint").alias(c) for c in adds),
    )
