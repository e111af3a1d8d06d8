"""Output sinks: table layouts, logs, the raw lake, the upsert table and reports."""
