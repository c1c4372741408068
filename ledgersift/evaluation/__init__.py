"""Score evaluation against labels, and threshold selection for a given review capacity."""
