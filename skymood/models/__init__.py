"""The sentiment pipeline and the weather regression network."""
