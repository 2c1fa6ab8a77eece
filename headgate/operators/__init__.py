"""DataFrame transformations. They publish no output, so batch and streaming jobs can share them."""
