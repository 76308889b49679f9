"""Finds the people behind devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobilog.operators.components import connected_components
from mobilog.session import stored


def names_someone(c: str) -> Column:
    """Whether an id holds more than spaces, tabs and line breaks."""
    return F.coalesce(F.col(c).rlike(r"[^ \t\r\n]"), F.lit(False))


def users_of_devices(clean: DataFrame) -> DataFrame:
    """(deviceid, user_id, devices, accounts): devices joined by chains of shared accounts are one user.

    user_id is the user's smallest deviceid.  Every device of an account is tied to
    the account's smallest device only, so the links grow with the devices and not
    with their pairs, however many devices an account has.  Devices that share no
    account with another are users of their own.
    """
    used = stored(clean.select("deviceid", F.when(names_someone("deviceid") & names_someone("account"), F.col("account")).alias("account"))
                  .distinct(), "devices-accounts")
    links = used.where(F.col("account").isNotNull())
    first = stored(links.groupBy("account").agg(F.min("deviceid").alias("first")), "accounts")
    groups = stored(connected_components(links.join(first, "account").select("deviceid", "first")), "users")
    devices = used.select("deviceid").distinct().join(groups.withColumnRenamed("id", "deviceid"), "deviceid", "left")
    devices = stored(devices.select("deviceid", F.coalesce("component", "deviceid").alias("user_id")), "devices-users")
    # All devices of an account are one user's, so its smallest device stands for them.
    accounts = (first.join(devices, F.col("first") == F.col("deviceid")).groupBy("user_id").agg(F.count("*").alias("accounts")))
    sizes = devices.groupBy("user_id").agg(F.count("*").alias("devices")).join(accounts, "user_id", "left")
    return devices.join(sizes, "user_id").select("deviceid", "user_id", "devices", F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))
