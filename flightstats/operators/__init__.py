"""DataFrame -> DataFrame building blocks of the flight jobs."""
