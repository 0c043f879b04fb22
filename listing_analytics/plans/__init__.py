"""Jobs composed from the operators, and ready-to-run queries over a data folder."""
