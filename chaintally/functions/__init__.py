"""Row-level expressions for amounts, hashes, timestamps and the node's JSON and binary formats."""
