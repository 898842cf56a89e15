"""Input tables, collected line formats, the weather grid and output sinks."""
