"""DataFrame-to-DataFrame operators over the campus logs."""
