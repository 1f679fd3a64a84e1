"""Sources and sinks: fixed-schema table readers, request planning and fetching,
and the snapshot and partitioned-table writers."""
