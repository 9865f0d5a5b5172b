"""Sources and sinks: input tables, bucket folders, result stores and export formats."""
