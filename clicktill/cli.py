"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clicktill.period import Period
from clicktill.plans import bootstrap, end_to_end, maintenance, replay, reporting
from clicktill.plans.erasure import erase_customers
from clicktill.plans.history import load_history
from clicktill.plans.integrity import audit_store
from clicktill.plans.receive import ChatRules
from clicktill.plans.scrub import scrub_feeds
from clicktill.plans.spend import sync_spend, upgrade_spend_table
from clicktill.queries.catalog import QUERIES
from clicktill.schemas import STORE_TABLES, Table
from clicktill.session import build_session
from clicktill.sources.feeds import FeedFolders
from clicktill.streaming import receiver
from clicktill.streaming.archive import archive_payloads
from clicktill.streaming.click_matches import track_click_matches
from clicktill.streaming.daily_kpis import track_daily_kpis
from clicktill.streaming.dedupe import track_unique_messages
from clicktill.streaming.last_touch import track_last_touch
from clicktill.streaming.new_contacts import track_new_contacts
from clicktill.streaming.revenue import track_revenue_by_ad
from clicktill.streaming.runner import StreamOptions


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    since: date | None = None,
    until: date | None = None,
) -> DataFrame | None:
    """Run a predefined query and preview the result or write it to Parquet."""
    period_kwargs = (
        {"period": Period(since or until, until or since)} if since or until else {}
    )
    if period_kwargs and "period" not in inspect.signature(QUERIES[name]).parameters:
        raise SystemExit(f"{name} does not take a period")
    result_df = QUERIES[name](spark, data_dir, **period_kwargs)
    return result_df.write.parquet(output_dir) if output_dir else result_df


def read_requests(spark: SparkSession, requests_dir: str) -> DataFrame:
    """Read customer erasure requests from a Parquet table with a ``psid`` column."""
    return spark.read.parquet(requests_dir)


JOBS: dict[str, Callable[..., object]] = {
    "create-tables": bootstrap.start_store,
    "import-tables": bootstrap.import_tables,
    "ingest": receiver.ingest_live_feeds,
    "ingest-chat": receiver.ingest_chat,
    "ingest-orders": receiver.ingest_orders,
    "ingest-links": receiver.ingest_links,
    "archive": archive_payloads,
    "validate-feeds": replay.validate_feeds,
    "load-history": load_history,
    "ingest-history": receiver.ingest_history,
    "sync-spend": sync_spend,
    "refresh-spend": receiver.refresh_spend,
    "upgrade-spend": upgrade_spend_table,
    "backfill-phones": maintenance.backfill_phones,
    "repair-conversations": maintenance.repair_conversation_ids,
    "refresh-conversations": maintenance.refresh_conversations,
    "audit": audit_store,
    "erase": erase_customers,
    "scrub-feeds": scrub_feeds,
    "compact": maintenance.compact_store,
    "list-unused": maintenance.list_unused,
    "report-dashboard": reporting.export_dashboard,
    "report-contacts": reporting.export_contact_metrics,
    "report-roas": reporting.export_ad_attribution,
    "report-top-customers": reporting.export_top_customers,
    "report-clv": reporting.export_clv_by_ad,
    "feeds-to-roas": end_to_end.refresh_and_report_roas,
    "feeds-to-clv": end_to_end.refresh_and_report_clv,
    "track-messages": track_unique_messages,
    "track-last-touch": track_last_touch,
    "track-kpis": track_daily_kpis,
    "track-new-contacts": track_new_contacts,
    "track-revenue": track_revenue_by_ad,
    "track-clicks": track_click_matches,
    "query": run_query,
    "sql": bootstrap.query_store,
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def table(name: str) -> Table:
    for candidate in STORE_TABLES:
        if candidate.name == name:
            return candidate
    raise ValueError(name)


# Extra argparse settings for options that need more than the plain string defaults.
_OPTIONS: dict[str, dict[str, Any]] = {
    "since": {"type": date.fromisoformat, "help": "first day, YYYY-MM-DD"},
    "until": {"type": date.fromisoformat, "help": "last day, included"},
    "as_of": {"type": instant, "help": "the time to look back from (default: now)"},
    "at": {"type": instant, "help": "the time to record (default: now)"},
    "lookback_days": {"type": int},
    "limit": {"type": int},
    "accounts": {"nargs": "+", "help": "ad account ids (default: all)"},
    "tables": {"nargs": "+", "type": table},
    "single_credit": {"action": "store_true", "help": "count no order twice"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "max_files": {"type": int, "help": "files per batch and feed"},
    "backfill": {"action": "store_true", "help": "backfill phones between batches"},
    "upkeep_batches": {
        "type": int,
        "help": "run the other jobs once per this many batches",
    },
    "echo_key": {"choices": ["sender", "recipient"]},
    "event_platform": {"action": "store_true"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}

# Composite parameters that are expanded into one CLI option per field.
_OPTION_GROUPS = {
    "pace": StreamOptions,
    "rules": ChatRules,
    "upkeep": receiver.MaintenanceJobs,
    "period": Period,
    "feeds": FeedFolders,
    "requests": read_requests,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicktill")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        summary = inspect.getdoc(job).splitlines()[0].replace("`", "")
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if (options.get("until") or date.max) < (options.get("since") or date.min):
        parser.error("--until is before --since")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("clicktill").setLevel(logging.INFO)
    result = _call_with_options(
        JOBS[options["job"]], {**options, "spark": build_session()}
    )
    if isinstance(result, maintenance.RepairResult):
        result = result.figures
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, dict | list | bool):
        print(json.dumps(result))


def _add_options(
    parser: argparse.ArgumentParser, target: Callable[..., object]
) -> None:
    for name, parameter in inspect.signature(target).parameters.items():
        if name in _OPTION_GROUPS:
            _add_options(parser, _OPTION_GROUPS[name])
        elif name != "spark":
            is_required = parameter.default is parameter.empty
            kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **_OPTIONS.get(name, {})
            )


def _call_with_options(
    target: Callable[..., object], options: Mapping[str, object]
) -> object:
    names = inspect.signature(target).parameters
    return target(
        **{
            n: (
                _call_with_options(_OPTION_GROUPS[n], options)
                if n in _OPTION_GROUPS
                else options[n]
            )
            for n in names
        }
    )
