"""Writers of the lake tables, the topics and the external database."""
