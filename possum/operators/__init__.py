"""DataFrame-to-DataFrame operators: feeds, marts, baskets and checks."""
