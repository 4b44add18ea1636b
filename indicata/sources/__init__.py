"""Readers for the raw inputs: landed tables, nested JSON documents, map-shaped
payloads, report-style CSV text, key lists and remote fetches."""
from indicata.sources.payloads import parse_payloads
from indicata.sources.polling import document_source
from indicata.sources.report_lines import read_report_lines, report_records
from indicata.sources.tables import read_table

__all__ = [
    "document_source", "parse_payloads",
    "read_report_lines", "read_table", "report_records",
]
