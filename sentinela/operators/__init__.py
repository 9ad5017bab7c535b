"""DataFrame operators: region selection, delay curves, audits and reports."""
