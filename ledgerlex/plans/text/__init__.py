"""Jobs and queries over speeches, documents and annotated sentences."""
