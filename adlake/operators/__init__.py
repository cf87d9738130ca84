"""DataFrame-to-DataFrame operators of the ad event pipeline."""
