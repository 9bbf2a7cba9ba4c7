"""Look up a job function of (spark, tables_dir) by its name in the plan modules."""

from __future__ import annotations

from adcredit.plans import attribution_jobs, dashboard_jobs, incremental_jobs, journey_jobs, mart_jobs, quality_jobs, traffic_jobs

MODULES = (attribution_jobs, mart_jobs, dashboard_jobs, traffic_jobs, quality_jobs, incremental_jobs, journey_jobs)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
