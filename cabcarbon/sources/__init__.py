"""Storage I/O for input files, warehouse tables and exports."""
