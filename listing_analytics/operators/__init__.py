"""DataFrame operators: cleaning, features, model, publishing, browsing, request logs, tables, lines, reports."""
