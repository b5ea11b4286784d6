"""Build, load, audit and screen watch-list entity tables with Apache Spark."""

__version__ = "0.1.0"
