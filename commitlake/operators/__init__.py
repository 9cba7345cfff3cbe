"""DataFrame-to-DataFrame operators; only sources, sinks and plans do I/O."""
