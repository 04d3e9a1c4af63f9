"""Reading and writing: table readers, filtered scans, sinks and snapshots."""
