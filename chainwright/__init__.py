"""Restore planning over the backup logs of a fleet of database servers, on Apache Spark."""

from chainwright.plans.chain import restore_plan
from chainwright.scripts.layout import restore_script
from chainwright.scripts.publish import write_scripts
from chainwright.session import build_session
from chainwright.sources.fleet import Fleet, SchemaError

__all__ = [
    "Fleet",
    "SchemaError",
    "build_session",
    "restore_plan",
    "restore_script",
    "write_scripts",
]
