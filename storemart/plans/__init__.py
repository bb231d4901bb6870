"""Jobs: ready-to-run plans over a folder of tables, composed from the operators."""
