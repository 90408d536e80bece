"""DataFrame-to-DataFrame transformations, each of which processes all users at once."""
