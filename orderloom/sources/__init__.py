"""Sources and sinks: input datasets, message feeds and output tables."""
