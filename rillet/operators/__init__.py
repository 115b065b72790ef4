"""DataFrame-to-DataFrame transforms. Each works on batch and streaming frames
unless its docstring says it needs a bounded input."""
