"""DataFrame-to-DataFrame operators of the release job."""
