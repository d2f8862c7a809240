"""Cleaning, loading and analysis of art-collection catalogues on Apache Spark."""

from gessolake.session import build_session
from gessolake.sources.catalogue import Catalogue
from gessolake.sources.database import Database

__all__ = ["Catalogue", "Database", "build_session"]
