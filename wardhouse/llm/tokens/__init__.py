"""Token encoding, token counting and sequence packing."""
