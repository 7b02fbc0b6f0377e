"""Command-line interface for running loader jobs on a store or named queries on a data folder."""

import argparse
import inspect
import logging
import os
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.catalog import discover_queries
from closebell.control.audits import requeue_intraday_only_days
from closebell.control.repair import REPAIR_TYPES, repair_file_log
from closebell.functions.dates import market_now
from closebell.functions.prices import moved_by
from closebell.history.upkeep import compact_history
from closebell.plans.alert_package import stock_alert_load
from closebell.plans.backfill import backfill
from closebell.plans.cycle import load_cycle
from closebell.plans.refresh import refresh_today
from closebell.plans.warehouse import Warehouse
from closebell.session import build_session
from closebell.settings import LOOK_BACK_DAYS, MOVE_ALERT_PERCENT
from closebell.sources.control_database import DatabaseStore
from closebell.sources.database import Connection
from closebell.sources.fetch import Feed
from closebell.sources.landing import payload_stream
from closebell.sources.store import PARTITION_GRAINS, Store
from closebell.streaming.loader import load_responses
from closebell.streaming.runner import start
from closebell.tables import EXCHANGES, TableSpec
from closebell.vault.business import business_vault_refresh
from closebell.vault.loading import load_new_history

Arguments = argparse.Namespace


def run_init(args: Arguments) -> None:
    """Initialise a store from exported tables, which must include exchanges. No data is copied."""
    _build_store(args).adopt(args.data)


def run_cycle(args: Arguments) -> None:
    """Backfill, refresh today and raise alerts. Schedule this hourly."""
    store = _build_store(args)
    exchanges = _select_exchanges(store, args)
    rule = _build_alert_rule(args)
    load_cycle(
        store,
        exchanges,
        args.now,
        rule,
        args.days_back,
        _build_feed(args),
        _build_warehouse(args),
    )


def run_backfill(args: Arguments) -> None:
    """Queue the missing trading days and load every pending day."""
    store = _build_store(args)
    backfill(
        store,
        _select_exchanges(store, args),
        args.now,
        args.days_back,
        _build_feed(args),
        _build_warehouse(args),
    )


def run_refresh(args: Arguments) -> None:
    """Requeue today, load one day per exchange and raise its alerts."""
    store = _build_store(args)
    exchanges = _select_exchanges(store, args)
    refresh_today(
        store,
        exchanges,
        args.now,
        _build_alert_rule(args),
        _build_feed(args),
        _build_warehouse(args),
    )


def run_alerts(args: Arguments) -> None:
    """Process the pending alert runs and mark them as done."""
    stock_alert_load(
        _build_store(args),
        _build_alert_rule(args),
        args.now,
        warehouse=_build_warehouse(args),
    )


def run_stream(args: Arguments) -> None:
    """Load XML files from a landing folder as they arrive."""
    store = _build_store(args)
    stream = payload_stream(store.spark, args.landing)
    load_batch = partial(load_responses, warehouse=_build_warehouse(args))
    start(store, "loader", stream, load_batch, args.every).awaitTermination()


def run_vault(args: Arguments) -> None:
    """Load new quote history into the data vault."""
    load_new_history(_build_store(args))


def run_consolidate(args: Arguments) -> None:
    """Rebuild the per-security quotes for newly processed dates."""
    business_vault_refresh(_build_store(args), args.now)


def run_repair(args: Arguments) -> None:
    """Repair the file log from the stored quotes."""
    store = _build_store(args)
    repair_file_log(store, _select_exchanges(store, args), args.now).groupBy(
        *REPAIR_TYPES
    ).count().show()


def run_upkeep(args: Arguments) -> None:
    """Requeue past days that were only loaded before market close, and compact the history."""
    store = _build_store(args)
    requeue_intraday_only_days(store, args.now)
    compact_history(store, args.now.date(), args.days_back, args.period)


def run_obsolete(args: Arguments) -> None:
    """Print the data folders not referenced by any table's current version."""
    store = _build_store(args)
    for name in store.table_names():
        for folder in store[TableSpec(name, {})].obsolete_folders():
            print(folder)


def run_query(args: Arguments) -> None:
    """Run a named query on a store or an export without modifying it."""
    query = discover_queries().get(args.name)
    if query is None:
        raise SystemExit(
            f"There is no query {args.name!r}; 'closebell list' shows them all"
        )
    time_args = {"now": args.now, "today": args.now.date()}
    query_kwargs = {
        name: time_args[name]
        for name in inspect.signature(query).parameters
        if name in time_args
    }
    result = query(build_session(), args.data, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def run_list(_: Arguments) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:26} {inspect.getdoc(query).splitlines()[0]}")


_OPTIONS = {
    "name": {"help": "the query to run"},
    "--store": {"required": True, "help": "the store's root folder"},
    "--grain": {
        "choices": PARTITION_GRAINS,
        "default": "month",
        "help": "partition size of new tables",
    },
    "--data": {
        "required": True,
        "help": "a folder of <table>.parquet exports, or a store",
    },
    "--output": {
        "help": "a new folder for the whole result as Parquet (default: print its start)"
    },
    "--now": {
        "type": datetime.fromisoformat,
        "help": "New York wall-clock time (default: now)",
    },
    "--exchange": {
        "action": "append",
        "help": "serve only this listed exchange; may be repeated",
    },
    "--days-back": {
        "type": int,
        "default": LOOK_BACK_DAYS,
        "help": "look-back in calendar days",
    },
    "--rule": {
        "help": "alert rule in SQL, like 'close > 2 * prev_close' (default: a 10%% move)"
    },
    "--client": {
        "type": pkgutil.resolve_name,
        "help": "module:function(se, quote_date) to fetch",
    },
    "--max-concurrent": {
        "type": int,
        "default": 4,
        "help": "limit on simultaneous requests",
    },
    "--period": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "compact only the period of this date; may be repeated",
    },
    "--vault": {
        "action": "store_true",
        "help": "load the vault too, and raise alerts from it",
    },
    "--database-env": {
        "metavar": "VARIABLE",
        "help": "environment variable with the JDBC URL of the holidays, the logs and table eod",
    },
    "--landing": {"required": True, "help": "the landing folder"},
    "--every": {"help": "interval like '1 hour' (default: stop when caught up)"},
}
_STORE_OPTIONS = ["--store", "--grain"]
_LOG_OPTIONS = [*_STORE_OPTIONS, "--database-env", "--now"]
_LOAD_OPTIONS = [*_LOG_OPTIONS, "--vault", "--exchange", "--client", "--max-concurrent"]
_COMMANDS = {
    "init": (run_init, [*_STORE_OPTIONS, "--data"]),
    "cycle": (run_cycle, [*_LOAD_OPTIONS, "--days-back", "--rule"]),
    "backfill": (run_backfill, [*_LOAD_OPTIONS, "--days-back"]),
    "refresh": (run_refresh, [*_LOAD_OPTIONS, "--rule"]),
    "alerts": (run_alerts, [*_LOG_OPTIONS, "--vault", "--rule"]),
    "stream": (run_stream, [*_STORE_OPTIONS, "--vault", "--landing", "--every"]),
    "vault": (run_vault, _STORE_OPTIONS),
    "consolidate": (run_consolidate, _LOG_OPTIONS),
    "repair": (run_repair, [*_LOG_OPTIONS, "--exchange"]),
    "upkeep": (run_upkeep, [*_LOG_OPTIONS, "--days-back", "--period"]),
    "obsolete": (run_obsolete, _STORE_OPTIONS),
    "query": (run_query, ["name", "--data", "--now", "--output"]),
    "list": (run_list, []),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="closebell", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, now=market_now(), database_env=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("closebell").setLevel(logging.INFO)
    args.run(args)


def _build_store(args: Arguments) -> Store:
    store = Store(build_session(), args.store, args.grain)
    connection = _get_connection(args)
    return store if connection is None else DatabaseStore(store, connection)


def _get_connection(args: Arguments) -> Connection | None:
    """Build a connection from the JDBC URL, kept in the environment as it may contain a password."""
    if args.database_env and args.database_env not in os.environ:
        raise SystemExit(f"closebell found no environment variable {args.database_env}")
    return Connection(os.environ[args.database_env]) if args.database_env else None


def _build_warehouse(args: Arguments) -> Warehouse:
    return Warehouse(_get_connection(args), args.vault)


def _select_exchanges(store: Store, args: Arguments) -> DataFrame:
    exchanges = store[EXCHANGES].read()
    selected = (
        exchanges.filter(F.col("se").isin(args.exchange))
        if args.exchange
        else exchanges
    )
    if selected.isEmpty():
        raise SystemExit(f"{args.store} lists no such exchange; see 'closebell init'")
    return selected


def _build_alert_rule(args: Arguments) -> Column:
    return F.expr(args.rule) if args.rule else moved_by(MOVE_ALERT_PERCENT)


def _build_feed(args: Arguments) -> Feed | None:
    return Feed(args.client, args.max_concurrent) if args.client else None
