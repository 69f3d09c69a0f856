"""Sources and sinks: warehouse tables, fixed-width EDI files, documents."""
