"""Spark analytics for paid-chat message logs.

The package cleans a message log, splits each fan-account pair's history into
sessions, computes per-session revenue and engagement features, cuts each
relationship into lifecycle stages, builds transcripts and profile records
from model replies, and clusters and summarizes stages.  Every operator is a
plain ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
