"""A lakehouse for the CSV backups of many offline shops, built on PySpark."""

from shoplake.layout import Lake
from shoplake.session import build_session

__all__ = ["Lake", "build_session"]
