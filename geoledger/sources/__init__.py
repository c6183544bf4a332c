"""Sources and sinks: landed tables, raw landing files, workbooks and published snapshots."""
