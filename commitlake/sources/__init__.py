"""Sources and sinks: table readers, warehouse versions, CSV and snapshot exports."""
