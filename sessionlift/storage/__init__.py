"""Storage layer: scratch tables in the shared checkpoint directory, and versioned output directories."""
