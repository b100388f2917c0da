"""Plans: whole jobs that read and write tables through a ``TableStore``."""
