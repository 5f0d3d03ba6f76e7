"""Sources and sinks: log tables, landing CSV lines and the job's own tables."""
