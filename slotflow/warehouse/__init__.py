"""Build and refresh the full star schema in a warehouse directory, and test changes to it."""
