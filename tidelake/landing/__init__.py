"""Landing area maintenance: inventory, validation and retention."""
