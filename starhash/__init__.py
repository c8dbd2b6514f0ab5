"""Apache Spark analytics for the call detail records of a mobile self-service menu."""

from starhash.config import Settings
from starhash.functions.privacy import HashKey
from starhash.plans.everything import run_all
from starhash.plans.run import Run
from starhash.session import build_session
from starhash.sources.tables import Table

__all__ = ["HashKey", "Run", "Settings", "Table", "build_session", "run_all"]
