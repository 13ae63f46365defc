"""Incremental ELT and sales analytics for wholesale liquor invoices, on PySpark."""

from caskline.operators.parsing import CsvFormat
from caskline.plans.cycle import run_cycle, run_if_changed
from caskline.plans.ingest import Loader
from caskline.plans.pipeline import incremental_run, initial_load
from caskline.session import build_session
from caskline.sources.stage import Stage
from caskline.sources.warehouse import Warehouse

__all__ = [
    "CsvFormat",
    "Loader",
    "Stage",
    "Warehouse",
    "build_session",
    "incremental_run",
    "initial_load",
    "run_cycle",
    "run_if_changed",
]
