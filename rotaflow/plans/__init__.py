"""Named jobs: read a table folder, run one operator with its parameters."""
