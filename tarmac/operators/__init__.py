"""DataFrame -> DataFrame operators over the raw feed and the curated fact."""
