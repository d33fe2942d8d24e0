"""Sales ledger, operating forecast and profit reporting on Apache Spark."""

from marginbook.policy import Policy
from marginbook.session import build_session

__all__ = ["Policy", "build_session"]
