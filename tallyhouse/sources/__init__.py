"""Reading and writing tables: schemas, CSV, supplier files, stored tables and scratch space."""
