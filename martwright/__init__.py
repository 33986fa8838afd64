"""Data-mart jobs on Spark: load messy text exports, join facts to dimensions, report and rank."""

__version__ = "0.1.0"
