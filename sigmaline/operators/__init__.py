"""DataFrame-to-DataFrame steps of the control-chart jobs."""
