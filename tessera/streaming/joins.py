"""Stream-stream joins of rides to customer and driver profile messages, and the fraud rules over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.streaming.windows import with_watermark

CUSTOMER_COLUMNS = {"name": "customer_name", "email": "email", "phone_number": "phone_number",
                    "address": "address"}
DRIVER_COLUMNS = {"name": "driver_name", "license_number": "license_number", "rating": "rating"}


def _profile(df: DataFrame, key: str, columns: dict[str, str], time_col: str | None = None) -> DataFrame:
    keep = [F.col(time_col)] if time_col else []
    return df.select(F.col(key).alias(f"__{key}"), *[F.col(s).alias(t) for s, t in columns.items()], *keep)


def _bounded(joined_cond, rides: DataFrame, profile: DataFrame, max_gap: str | None, time_col: str):
    if not max_gap:
        return joined_cond
    gap = F.expr(f"INTERVAL {max_gap}")
    return (joined_cond & (profile[time_col] >= rides["event_time"] - gap)
            & (profile[time_col] <= rides["event_time"] + gap))


def _salted_rides(rides: DataFrame, salts: int) -> DataFrame:
    if salts <= 1 or "__salt" in rides.columns:
        return rides
    cols = [F.col(f"`{c}`") for c in rides.columns]
    return rides.withColumn("__salt", F.pmod(F.xxhash64(*cols), F.lit(salts)).cast("int"))


def _salted_profile(profile: DataFrame, salts: int) -> DataFrame:
    if salts <= 1:
        return profile
    return profile.withColumn("__psalt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))


def _salt_cond(cond, rides: DataFrame, profile: DataFrame, salts: int):
    return cond & (rides["__salt"] == profile["__psalt"]) if salts > 1 else cond


def stream_join(rides: DataFrame, customers: DataFrame, max_gap: str | None = None,
                profile_time: str = "profile_time", salts: int = 1) -> DataFrame:
    """Inner join of rides to customer messages on customer id.

    Without ``max_gap`` the join has no time bound: every pair matches however far
    apart, and Spark keeps both sides in state for good. With ``max_gap`` (e.g.
    ``"1 hour"``) a profile matches only rides within that distance of its own
    ``profile_time``; with watermarks on both inputs Spark then drops old state.
    ``customers`` may also be a batch frame, which makes this a stateless
    stream-static join. Repeated profiles and deliveries multiply rows; only the
    ride's event time is kept.

    ``salts`` spreads each customer over that many join partitions: a ride takes
    one salt from a hash of its own content and every profile message is copied
    once per salt, so each pair still meets exactly once while a hot customer's
    rides and state are split across tasks.
    """
    r = _salted_rides(rides, salts)
    c = _salted_profile(_profile(customers, "customer_id", CUSTOMER_COLUMNS, profile_time if max_gap else None), salts)
    cond = _bounded(r["customer_id"] == c["__customer_id"], r, c, max_gap, profile_time)
    out = r.join(c, _salt_cond(cond, r, c, salts), "inner").drop("__customer_id", "__psalt")
    out = out.drop(profile_time) if max_gap else out
    return out if "__salt" in rides.columns else out.drop("__salt")


def stream_join_three(rides: DataFrame, customers: DataFrame, drivers: DataFrame, max_gap: str | None = None,
                      profile_time: str = "profile_time", salts: int = 1) -> DataFrame:
    """Rides joined to customer messages and then to driver messages (two chained inner joins)."""
    r = _salted_rides(rides, salts)
    d = _salted_profile(_profile(drivers, "driver_id", DRIVER_COLUMNS, profile_time if max_gap else None), salts)
    joined = stream_join(r, customers, max_gap, profile_time, salts)
    cond = _bounded(joined["driver_id"] == d["__driver_id"], joined, d, max_gap, profile_time)
    out = joined.join(d, _salt_cond(cond, joined, d, salts), "inner").drop("__driver_id", "__psalt", "__salt")
    return out.drop(profile_time) if max_gap else out


def fraud_customers(joined: DataFrame, size: str = "1 minute", over: int = 5,
                    watermark: str | None = "1 minute") -> DataFrame:
    """Customers with more than ``over`` rides in one tumbling window, with their fare total."""
    src = with_watermark(joined, "event_time", watermark)
    counts = src.groupBy(F.window("event_time", size), F.col("customer_id")).agg(
        F.sum("fare").alias("total_fare"), F.count("ride_id").alias("ride_count"))
    return counts.filter(F.col("ride_count") > over)


def fraud_drivers(joined: DataFrame, size: str = "1 minute", over: int = 1,
                  watermark: str | None = "1 minute") -> DataFrame:
    """Drivers with more than ``over`` rides in one tumbling window, listing the customers (repeats kept)."""
    src = with_watermark(joined, "event_time", watermark)
    counts = src.groupBy(F.window("event_time", size), F.col("driver_id")).agg(
        F.count("ride_id").alias("ride_count"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return counts.filter(F.col("ride_count") > over)
