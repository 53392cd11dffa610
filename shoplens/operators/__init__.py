"""DataFrame -> DataFrame transforms; no actions, no driver-side loops over rows."""
