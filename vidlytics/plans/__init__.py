"""Jobs that read a folder of tables, run operators and return or write results."""
