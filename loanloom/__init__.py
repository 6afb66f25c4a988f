"""A PySpark loan warehouse that lands and stages raw feeds, maintains a star schema and runs data tests."""

from loanloom.plans.elt import Mode, RunReport, load_tables, run_elt
from loanloom.session import build_session
from loanloom.storage.warehouse import Warehouse

__all__ = ["Mode", "RunReport", "Warehouse", "build_session", "load_tables", "run_elt"]
__version__ = "0.1.0"
