"""Reports and models over sequences, hits and run histories."""
