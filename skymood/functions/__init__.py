"""Column-level functions: text cleaning, emoticons, time, location, numbers."""
