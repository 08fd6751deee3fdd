"""Storage backends: the shared working directory, warehouse tables and relational databases."""
