"""DataFrame transformations. They write only temporary tables in the shared directory."""
