"""Playmart: a star-schema warehouse for the logs and song catalogue of a music service, built on PySpark."""

from playmart.plans.load import RejectedRecordsError, load_files, load_rows
from playmart.plans.star import reset_star
from playmart.session import build_session
from playmart.sources.warehouse import Warehouse

__all__ = [
    "RejectedRecordsError",
    "Warehouse",
    "build_session",
    "load_files",
    "load_rows",
    "reset_star",
]
