"""Sources and sinks: warehouse tables, topics, bulk files and databases."""
