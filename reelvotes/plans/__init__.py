"""End-to-end jobs. Each reads its inputs, writes its outputs to a directory, and returns the saved outputs."""
