"""Card-payment ingestion, publishing and analytics on Apache Spark."""

from tillflow.session import build_session, prepare_session

__all__ = ["build_session", "prepare_session"]
