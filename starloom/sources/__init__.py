"""Sources and sinks: file formats, raw log lines, catalog tables and manifests."""
