"""Inputs and storage: extract catalog and line tables, delimited files, warehouse tables, JDBC delivery."""
