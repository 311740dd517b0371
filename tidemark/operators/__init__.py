"""DataFrame-to-DataFrame operators over the feed, the stage and the destination table."""
