"""Structured Streaming jobs over daily county report files."""

from casewatch.streaming.incidence import read_report, start_incidence_stream, update_report
from casewatch.streaming.ingest import ingest_daily_files, read_ingested, read_report_stream

__all__ = [
    "ingest_daily_files",
    "read_ingested",
    "read_report",
    "read_report_stream",
    "start_incidence_stream",
    "update_report",
]
