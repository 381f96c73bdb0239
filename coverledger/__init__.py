"""Sales, pay and branch-cost reporting for an insurance broker, on Apache Spark."""

__version__ = "0.1.0"
