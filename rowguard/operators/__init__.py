"""DataFrame-to-DataFrame operators. None of them writes; only sources and plans do."""
