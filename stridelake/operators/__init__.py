"""DataFrame operators that stay parallel when the data is skewed towards one user or device."""
