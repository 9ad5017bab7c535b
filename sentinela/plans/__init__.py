"""End-to-end jobs: from landed tables, raw files or ZIP deliveries to the two outputs."""
