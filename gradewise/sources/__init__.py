"""Sources: delimited files on any Hadoop filesystem, and uploads held as line tables."""

from gradewise.sources.delimited import read_samples, storage_reader_options
from gradewise.sources.tables import read_table
from gradewise.sources import uploads

__all__ = ["read_samples", "storage_reader_options", "read_table", "uploads"]
