"""Ad hoc SQL queries over the input tables."""
