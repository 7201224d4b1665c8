"""Writers: clean exports, grids, yearly datasets and JSON envelopes."""
