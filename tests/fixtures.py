"""A small hand-made dataset covering the attribution and reporting rules.

All rows are invented for the tests; dates are in March 2024."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from adcredit.sources.schemas import ADS_SCHEMA, LEADS_SCHEMA, SESSIONS_SCHEMA


def ts(day: int, hour: int, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, 0, micro)


SESSIONS = [
    ("v01", ts(1, 9), "vk", "cpc", "alpha", None),
    ("v01", ts(1, 10), "yandex", "cpc", "alpha", None),
    ("v01", ts(2, 8), "google", "organic", None, None),
    ("v02", ts(1, 11), "yandex", "cpc", "alpha", None),
    ("v03", ts(1, 12), "yandex", "cpc", "alpha", None),
    ("v03", ts(3, 12), "vk", "cpc", "beta", None),
    ("v04", ts(1, 23, 59), "vk", "cpc", "beta", None),
    ("v05", ts(1, 8), "yandex", "cpc", "alpha", None),
    ("v05", ts(2, 9), "telegram", "cpp", "gamma", None),
    ("v06", ts(2, 10), "vk", "social", "delta", None),
    ("v07", ts(2, 11), "yandex", "cpc", "omega", None),
    ("v08", ts(2, 12), "yandex", None, "alpha", None),
    ("v09", ts(2, 13), "yandex", "cpc", None, None),
    ("v10", ts(3, 14), "site", "referral", "gamma", None),
    ("v11", ts(3, 15), "vk", "cpc", "zeta", None),
]


def lead(lead_id, visitor, when, amount, status):
    return (lead_id, visitor, when, amount, "won" if status == 142 else "lost", status)


LEADS = [
    lead("L01", "v01", ts(5, 10), 1000, 142),
    lead("L02", "v02", ts(1, 11), 500, 142),
    lead("L03", "v03", ts(2, 12), 800, 142),
    lead("L04", "v04", ts(2, 0, 1), 300, 142),
    lead("L05", "v04", ts(5, 9), 900, 142),
    lead("L06", "v05", ts(4, 9), 700, 142),
    lead("L07", "v06", ts(9, 10), 400, 142),
    lead("L08", "v07", ts(3, 11), 50, 143),
    lead("L09", "v11", ts(3, 16), 100, 142),
]

YA_ADS = [
    (ts(1, 0), "yandex", "cpc", "alpha", None, 120),
    (ts(1, 12), "yandex", "cpc", "alpha", None, 80),
    (ts(2, 0), "yandex", "cpc", "alpha", None, 999),
    (ts(2, 0), "yandex", "cpc", "omega", None, 90),
    (ts(2, 0), "yandex", "cpc", None, None, 70),
]

VK_ADS = [
    (ts(1, 0), "vk", "cpc", "beta", None, 100),
    (ts(3, 0), "vk", "cpc", "beta", None, 60),
    (ts(3, 0), "vk", "cpc", "zeta", None, 30),
]


def frames(spark: SparkSession, sessions=SESSIONS, leads=LEADS, ya=YA_ADS, vk=VK_ADS) -> dict[str, DataFrame]:
    return {
        "sessions": spark.createDataFrame(sessions, SESSIONS_SCHEMA),
        "leads": spark.createDataFrame(leads, LEADS_SCHEMA),
        "ya_ads": spark.createDataFrame(ya, ADS_SCHEMA),
        "vk_ads": spark.createDataFrame(vk, ADS_SCHEMA),
    }


def write_tables(spark: SparkSession, folder: str, **overrides) -> str:
    """Write the dataset (or overridden row lists) as ``<folder>/<name>.parquet``."""
    for name, df in frames(spark, **overrides).items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
