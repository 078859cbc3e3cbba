"""The reporting layer: views, dashboard extracts and mergeable summaries."""
