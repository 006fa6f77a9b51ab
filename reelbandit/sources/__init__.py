"""Table schemas, readers and sinks."""

from reelbandit.sources.tables import SCHEMAS, read_table, Tables
