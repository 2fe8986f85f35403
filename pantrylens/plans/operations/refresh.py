"""Incremental refresh of the daily activity report."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantrylens.functions.times import week_number
from pantrylens.operators.daily_metrics import (
    DAILY_SUM_COLUMNS,
    classify_events,
    compute_daily_contributions,
    merge_aggregates,
    metric_columns,
    sum_by_day,
    aggregate_events,
)
from pantrylens.session import run_concurrently
from pantrylens.sources import Tables
from pantrylens.sources.folders import Folder
from pantrylens.sources.recent_groups import RecentGroupsTable
from pantrylens.sources.scratch import Scratch
from pantrylens.sources.sinks import OutputPath, resolve_output_folder
from pantrylens.sources.upserts import UpsertTable

_SEARCHES_SCHEMA = "search_id bigint, day date, session_id string"
_AGGREGATES_SCHEMA = """day date, session_id string, recipe_id string, deliveries bigint, views bigint, searches bigint,
    first_seen timestamp_ntz, last_seen timestamp_ntz"""
_REPORT_SCHEMA = """day date, session_count bigint, avg_session_duration double, avg_search_count double,
    recipe_id string, recipe_views bigint, sessions bigint, starts bigint, seconds bigint,
    weight double, weighted_searches double"""


def refresh_daily_activity(
    spark: SparkSession, loads: Mapping[str, DataFrame], *, output: OutputPath = None
) -> DataFrame:
    """Apply the named loads of raw events not yet committed to ``output``, and return the stored report.

    The result matches a full recomputation of the report, regardless of how rows are split across loads.
    """
    store = DailyActivityStore(resolve_output_folder(spark, output, "daily-activity"))
    unfinished = store.unfinished_load()
    for name in sorted(loads, key=lambda name: name != unfinished):
        store.apply(name, loads[name])
    return store.read()


class DailyActivityStore:
    """The stored report and the state needed to update it without rereading earlier loads.

    The state consists of aggregates per day and session or recipe, the ids of searches already counted, and
    the sums used to compute daily averages. A late-arriving row can change a session on every day it spans,
    so each load retracts its sessions' previous contributions to those sums and adds the updated ones.
    Sessions are partitioned by their last day, and searches and recipes by week. A load reads only the partitions
    for the sessions it continues and the weeks it has rows for.
    """

    def __init__(self, folder: Folder):
        self._spark = folder.spark
        self._loads = folder / "loads"
        week = week_number("day")
        self._searches = UpsertTable(
            folder / "searches",
            _SEARCHES_SCHEMA,
            ["day", "search_id"],
            partition_by=week,
        )
        self._recipes = UpsertTable(
            folder / "recipes",
            _AGGREGATES_SCHEMA,
            ["day", "recipe_id"],
            partition_by=week,
        )
        self._sessions = RecentGroupsTable(
            folder / "sessions", _AGGREGATES_SCHEMA, "session_id", "day"
        )
        self._report = UpsertTable(folder / "report", _REPORT_SCHEMA, ["day"])

    def read(self) -> DataFrame:
        """Return the report as of the last committed load."""
        return self._report.read().drop("recipe_views", *DAILY_SUM_COLUMNS)

    def unfinished_load(self) -> str | None:
        """Return the name of the load that an earlier run started but did not commit, if any."""
        started_loads = self._begun()
        return (
            started_loads[-1]
            if len(started_loads) > self._report.next_version()
            else None
        )

    def apply(self, name: str, activity: DataFrame) -> None:
        """Apply or resume a load. A load already committed under this name is skipped without being read."""
        started_loads = self._begun()
        if name not in started_loads:
            if unfinished := self.unfinished_load():
                raise RuntimeError(
                    f"the load {unfinished} was stopped, and must be applied again first"
                )
            (self._loads / f"{len(started_loads):010d}-{quote(name, safe='')}").create()
            started_loads.append(name)
        version = started_loads.index(name)
        if version >= self._report.next_version():
            activity = Tables(self._spark, {"website_activity": activity})[
                "website_activity"
            ]
            with Scratch(self._spark) as scratch:
                self._add(
                    scratch.keep(
                        aggregate_events(classify_events(activity), "search_id")
                    ),
                    version,
                    scratch,
                )

    def _begun(self) -> list[str]:
        return [unquote(entry.partition("-")[2]) for entry in self._loads.names()]

    def _add(self, load: DataFrame, version: int, scratch: Scratch) -> None:
        """Merge a load into the state and report. Each step reads the pre-load state, so retries are idempotent."""
        searches = load.select("search_id", "day", "session_id").dropna(
            subset="search_id"
        )
        duplicate_searches = self._searches.read(
            before=version, matching=searches.drop("session_id")
        )
        corrections = duplicate_searches.select(
            "day", "session_id", F.lit(-1).alias("searches")
        )

        is_recipe = F.col("recipe_id").isNotNull()
        old_recipes = self._recipes.read(
            before=version, matching=load.filter(is_recipe).select("day", "recipe_id")
        )
        old_sessions = self._sessions.read(load.filter(~is_recipe), version, scratch)
        old = scratch.keep(old_recipes.union(old_sessions))
        partial_aggs = old.unionByName(load.drop("search_id")).unionByName(
            corrections, allowMissingColumns=True
        )
        new = scratch.keep(merge_aggregates(partial_aggs))

        # View counts only increase, so a day's top recipe is either the stored one or one updated by this load.
        retractions = compute_daily_contributions(old).withColumns(
            {name: -F.col(name) for name in DAILY_SUM_COLUMNS}
        )
        stored = self._report.read(matching=new.select("day")).select(
            *retractions.columns
        )
        daily_totals = sum_by_day(
            stored.union(retractions).union(compute_daily_contributions(new))
        )

        state = {
            self._searches: searches,
            self._recipes: new.filter(is_recipe),
            self._sessions: new.filter(~is_recipe),
        }
        run_concurrently(
            self._spark,
            [partial(table.commit, df, version) for table, df in state.items()],
        )
        self._report.commit(
            daily_totals.select(*metric_columns(), "recipe_views", *DAILY_SUM_COLUMNS),
            version,
        )
