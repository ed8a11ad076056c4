"""Sources and sinks: databases, CSV files, the landing area, the lake and the catalog."""
