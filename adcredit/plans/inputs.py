"""Shared inputs of the jobs: the raw tables of one folder and the attribution
table derived from them."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from adcredit.functions.columns import AD_PLATFORM_SOURCES
from adcredit.operators.attribution import last_paid_click
from adcredit.operators.marts import daily_cost_mart, daily_funnel, filter_report
from adcredit.operators.spend import daily_ad_spend
from adcredit.sources.readers import day_slices, jdbc_day_range, read_jdbc_table, read_table
from adcredit.sources.schemas import DAY_COLUMNS, LEAD_HISTORY_SCHEMA, TABLE_SCHEMAS, UTM


JDBC_PREFIX = "adcredit.jdbc."
#: Connections that read one table at the same time.
JDBC_SLICES = 16
SCHEMAS = TABLE_SCHEMAS | {"lead_history": LEAD_HISTORY_SCHEMA}


def _jdbc_table(spark: SparkSession, url: str, name: str) -> DataFrame:
    """Table ``name`` from the database at ``url``.  Connection options come from
    session settings ``adcredit.jdbc.<option>`` (user, password, driver, fetchsize, ...);
    The table is read in ``JDBC_SLICES`` ranges of days side by side.  ``adcredit.jdbc.<table>.slices`` sets another number, ``.dayColumn``
    another column, and ``.firstDay`` with ``.lastDay`` spare the question for the table's first and last day."""
    settings = {k[len(JDBC_PREFIX):]: v for k, v in spark.conf.getAll.items() if k.startswith(JDBC_PREFIX)}
    options = {k: v for k, v in settings.items() if k.split(".")[0] not in SCHEMAS}
    column = settings.get(f"{name}.dayColumn", DAY_COLUMNS[name])
    if f"{name}.firstDay" in settings:
        days = tuple(date.fromisoformat(settings[f"{name}.{day}"]) for day in ("firstDay", "lastDay"))
    else:
        days = jdbc_day_range(spark, url, name, column, options)
    slices = day_slices(column, *days, int(settings.get(f"{name}.slices", JDBC_SLICES))) if days else None
    return read_jdbc_table(spark, url, name, SCHEMAS[name], slices, options)


@dataclass
class Tables:
    """Lazily read raw tables under ``location``: a folder holding
    ``<name>.parquet`` (or another file format), or a ``jdbc:`` URL of a database
    holding tables of the same names."""

    spark: SparkSession
    location: str
    fmt: str = "parquet"
    _cache: dict = field(default_factory=dict)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            if self.location.startswith("jdbc:"):
                self._cache[name] = _jdbc_table(self.spark, self.location, name)
            else:
                self._cache[name] = read_table(self.spark, self.location, name, SCHEMAS[name], self.fmt)
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self._get("sessions")

    @property
    def leads(self) -> DataFrame:
        return self._get("leads")

    @property
    def lead_history(self) -> DataFrame:
        return self._get("lead_history")

    @property
    def ya_ads(self) -> DataFrame:
        return self._get("ya_ads")

    @property
    def vk_ads(self) -> DataFrame:
        return self._get("vk_ads")

    def _derived(self, key: tuple, build) -> DataFrame:
        # One DataFrame per derived relation, so a job that reads it twice gets one
        # plan, and Spark reuses its shuffles.
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    def attributed(self, paid: Column | None = None, with_content: bool = False) -> DataFrame:
        """The last paid click attribution table."""
        if paid is not None:
            return last_paid_click(self.sessions, self.leads, paid=paid, with_content=with_content)
        return self._derived(
            ("attributed", with_content),
            lambda: last_paid_click(self.sessions, self.leads, with_content=with_content),
        )

    def spend(self, combine: str = "distinct", keys=UTM) -> DataFrame:
        """Daily spend of both platforms per day and ``keys``."""
        return self._derived(
            ("spend", combine, tuple(keys)),
            lambda: daily_ad_spend(self.ya_ads, self.vk_ads, keys=keys, combine=combine),
        )

    def funnel(self, keys=UTM) -> DataFrame:
        with_content = "utm_content" in keys
        return self._derived(
            ("funnel", tuple(keys)), lambda: daily_funnel(self.attributed(with_content=with_content), keys=keys)
        )

    def mart(self, combine: str = "distinct", keys=UTM) -> DataFrame:
        """The daily cost mart (funnel with same-day spend)."""
        return self._derived(
            ("mart", combine, tuple(keys)),
            lambda: daily_cost_mart(self.funnel(keys), self.spend(combine, keys), keys=keys),
        )


@dataclass(frozen=True)
class DashboardFilter:
    """The dashboard's filter panel: inclusive visit days and exact tag lists;
    ``None`` means no filter.  The default is the April 2024 view of the two ad
    platforms."""

    date_from: date | None = date(2024, 4, 1)
    date_to: date | None = date(2024, 4, 30)
    sources: tuple[str, ...] | None = AD_PLATFORM_SOURCES
    mediums: tuple[str, ...] | None = None
    campaigns: tuple[str, ...] | None = None

    def apply(self, df: DataFrame, day_column: str = "visit_date") -> DataFrame:
        return filter_report(
            df,
            self.date_from,
            self.date_to,
            self.sources,
            self.mediums,
            self.campaigns,
            day_column=day_column,
        )
