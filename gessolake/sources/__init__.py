"""Table sources and sinks: schemas, datasets, file formats and versioned folders."""
